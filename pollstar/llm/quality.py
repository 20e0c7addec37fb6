"""Quality scores by positive-unlabelled learning.

Trusted good documents are the positives; a sample of all web text is the
unlabelled set, a mixture of good and bad in the proportion of the class
prior.  The classifier minimises the non-negative unbiased risk: the risk of
calling unlabelled text bad, less the share of it that good text causes, is
never allowed to fall below zero, which would be fitting noise.

The model is additive over binned measures of a whole text, such as shares of
symbols, capitals and repeated words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from pollstar.llm.textops import LOWER, SPACED, prefix_hashes, shingle_hashes, span_hashes, utf8, word_spans

#: Documents in each of the two sets that a model is fitted on, at most.
SAMPLE = 10_000
BINS = 12
_SYMBOLS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def _repeated(hashes: np.ndarray) -> float:
    return 1.0 - len(np.unique(hashes)) / len(hashes) if len(hashes) else 0.0


def measures(text: str | None) -> np.ndarray:
    """Measures of one text; null and empty texts give zeros."""
    data = utf8(text)
    counts = np.bincount(data, minlength=256)
    n = max(len(data), 1)
    starts, ends = word_spans(data, SPACED)
    lengths = ends - starts
    hashes = span_hashes(prefix_hashes(LOWER[data]), starts, ends)
    words = max(len(hashes), 1)
    line_ends = np.flatnonzero(data == 10)
    edges = np.concatenate([[0], line_ends, [len(data)]])
    most = np.unique(hashes, return_counts=True)[1].max() / words if len(hashes) else 0.0
    return np.concatenate([
        counts[_SYMBOLS] / n,
        [counts[65:91].sum() / n, counts[48:58].sum() / n, counts[128:].sum() / n, (len(line_ends) + 1) / words,
         np.log1p(len(hashes)), lengths.mean() if len(hashes) else 0.0, lengths.std() if len(hashes) else 0.0,
         (hashes[1:] == hashes[:-1]).sum() / words, _repeated(hashes), _repeated(shingle_hashes(hashes, 3)), most,
         np.diff(edges).max() / n]]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Bin edges of every measure and a weight per bin."""
    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that a text is good, from its measures."""
        return _sigmoid(self.weights[_binned(rows, self.edges)].sum(axis=1) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _binned(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Index of the weight that each measure of each row selects."""
    bins = np.stack([np.searchsorted(edges[j], rows[:, j], side="left") for j in range(rows.shape[1])], axis=1)
    return bins + np.arange(rows.shape[1]) * (edges.shape[1] + 1)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
        decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk with logistic loss; without positives or unlabelled rows all scores are the prior."""
    start = float(np.log(prior / (1 - prior)))
    width = (positive if len(positive) else unlabelled).shape[1]
    both = np.concatenate([positive, unlabelled])
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros((width, BINS - 1)), np.zeros(width * BINS), start)
    # Rare values matter most: half of the edges split the upper tail.
    levels = np.unique(np.concatenate([np.linspace(0, 1, BINS // 2 + 1)[1:-1], 1 - 0.5 ** np.arange(2, BINS - BINS // 2 + 2)]))
    edges = np.quantile(both, levels, axis=0).T
    size = width * (len(levels) + 1)
    at_p, at_u = _binned(positive, edges), _binned(unlabelled, edges)
    w, bias = np.zeros(size), start
    mean, square = np.zeros(size + 1), np.zeros(size + 1)

    def slope(at: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        sums = np.bincount(at.ravel(), np.repeat(per_row, at.shape[1]), size)
        return np.append(sums, per_row.sum()) / len(at)

    for step in range(1, steps + 1):
        p, u = _sigmoid(w[at_p].sum(axis=1) + bias), _sigmoid(w[at_u].sum(axis=1) + bias)
        bad_risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        bad = slope(at_u, u) - prior * slope(at_p, p)
        gradient = prior * slope(at_p, p - 1) + bad if bad_risk >= 0 else -bad
        gradient[:-1] += decay * w
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - change[:-1], bias - change[-1]
    return QualityModel(edges, w, float(bias))


@F.pandas_udf(ArrayType(FloatType()))
def _measures(texts: pd.Series) -> pd.Series:
    return pd.Series([measures(t) for t in texts], dtype=object)


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> QualityModel:
    """Fit a model on documents and the labels given for some of them (1 good, 0 bad).

    The positives are up to ``sample`` documents labelled good, the unlabelled
    set up to ``sample`` documents of any kind, both drawn by a hash of the id.
    The class prior is the share of good among all labels given.
    """
    given = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).where("label is not null")
    share, n = given.agg(F.avg(F.col("label").cast("double")), F.count("*")).first()
    prior = min(max(share if n else 0.5, 0.01), 0.99)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def drawn(ids: DataFrame, kind: int) -> DataFrame:
        return ids.select("doc_id").orderBy(F.xxhash64(F.lit(kind), "doc_id"), "doc_id").limit(sample).withColumn("kind", F.lit(kind))

    chosen = drawn(given.where("label = 1"), 1).unionAll(drawn(texts, 0))
    # At most 2 * sample ids, so the broadcast is small whatever the corpus.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("kind", _measures("text").alias("m")).collect()
    width = len(measures(None))
    sets = [np.array([r["m"] for r in rows if r["kind"] == kind], dtype=np.float64).reshape(-1, width) for kind in (1, 0)]
    return fit(sets[0], sets[1], prior)


def score(docs: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """The documents with their quality from 0 to 1 in column ``to``; null texts are scored as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        rows = np.array([measures(t) for t in texts], dtype=np.float64)
        return pd.Series(model.score(rows) if len(rows) else [], dtype="float64")

    return docs.withColumn(to, scored(F.col(text)))
