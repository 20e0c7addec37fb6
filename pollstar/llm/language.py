"""Language identification with string kernels.

Two texts are as alike as the character n-grams that both have, whatever
their length (a blended-spectrum kernel over presence): the number of common
n-grams over the geometric mean of both numbers.  A few hundred landmark texts
stand for all texts (Nyström's method), and kernel ridge regression fits one
language against the rest on each text's likeness to them.

N-grams are numbered by a hash, so a text is a row of ones and zeros, and its
likeness to every landmark is a matrix product.  Scoring multiplies blocks of
such rows by the landmarks' rows already multiplied by their weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from pollstar.llm.textops import mix

#: Texts that a model is fitted on, at most; languages take turns, so rare ones are among them.
SAMPLE = 3000
LANDMARKS = 300
LONGEST = 4
#: Numbers that n-grams are hashed to (a power of two).
WIDTH = 1 << 16
ROWS_AT_ONCE = 64
#: Parts of a language that the sample is drawn from.
PARTS = 256
RIDGE = 1e-3
UNKNOWN = "und"

_U = np.uint64
_FACTOR = _U(0x9E3779B97F4A7C15)


def ngram_numbers(text: str | None) -> np.ndarray:
    """Numbers of all n-grams of one to four characters of a text, in lower case; repeats included."""
    characters = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(_U)
    hashes, found = np.zeros(len(characters), dtype=_U), []
    for n in range(1, min(LONGEST, len(characters)) + 1):
        hashes = (hashes[:len(characters) - n + 1] + characters[n - 1:] + _U(1)) * _FACTOR
        hashes ^= hashes >> _U(29)
        found.append((mix(hashes) % _U(WIDTH)).astype(np.int64))
    return np.concatenate(found) if found else np.empty(0, dtype=np.int64)


def presence(texts: Iterable[str | None], rows: int) -> np.ndarray:
    """One row per text with a one for each n-gram it has."""
    block = np.zeros((rows, WIDTH), dtype=np.float32)
    for row, text in zip(block, texts, strict=True):
        row[ngram_numbers(text)] = 1
    return block


def kernel(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Likeness of every row to every other one, from 0 to 1; a text without n-grams is like none."""
    sizes = np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(others.sum(axis=1), 1))
    return (rows @ others.T) / sizes


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and for each a weight per n-gram and a constant."""
    languages: list[str]
    weights: np.ndarray
    constants: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """How well each language fits each presence row: about 1 for a sure yes and 0 for a sure no."""
        return rows @ self.weights / np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None] + self.constants


def fit(packed: list[bytes], languages: list[str]) -> LanguageModel:
    """Fit on presence rows packed to bits and their languages; the first rows serve as landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((WIDTH, 0), dtype=np.float32), np.zeros(0))

    def unpacked(rows: list[bytes]) -> np.ndarray:
        return np.unpackbits(np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)

    landmarks = unpacked(packed[:LANDMARKS])
    likeness = np.concatenate([kernel(unpacked(packed[at:at + ROWS_AT_ONCE]), landmarks)
                               for at in range(0, len(packed), ROWS_AT_ONCE)]).astype(np.float64)
    wanted = (np.array(languages)[:, None] == np.array(names)).astype(np.float64)
    constants = wanted.mean(axis=0)
    among = likeness[:len(landmarks)]
    penalty = RIDGE * len(packed) * (among + 1e-3 * np.eye(len(among)))
    shares = np.linalg.solve(likeness.T @ likeness + penalty, likeness.T @ (wanted - constants))
    shares /= np.sqrt(np.maximum(landmarks.sum(axis=1), 1))[:, None]
    return LanguageModel(names, landmarks.T @ shares.astype(np.float32), constants)


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    return pd.Series([np.packbits(presence([text], 1).astype(bool)).tobytes() for text in texts], dtype=object)


def has_letter(text: str):
    """Whether a text column holds a letter of any alphabet."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def train(docs: DataFrame, text: str = "text", language: str = "lang", doc_id: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Fit a model on at most ``sample`` whole texts whose language is given, drawn by a hash of their id.

    Languages take turns until the sample is full.  Rows without a language
    or without a letter teach nothing.
    """
    known = docs.where(F.col(language).isNotNull() & has_letter(text))
    ids = known.select(F.col(doc_id).alias("doc_id"), F.col(language).alias("language"))
    drawn = F.xxhash64("doc_id")
    # Each language is thinned in many parts first, so no task orders all its texts.
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS)).alias("part")
    within = Window.partitionBy("language", "part").orderBy(drawn, "doc_id")
    few = (ids.select("*", part).withColumn("nth", F.row_number().over(within))
           .where(F.col("nth") <= max(4 * sample // PARTS, 1)).drop("part", "nth"))
    turns = (few.withColumn("turn", F.row_number().over(Window.partitionBy("language").orderBy(drawn, "doc_id")))
             .where(F.col("turn") <= sample).orderBy("turn", "language").limit(sample))
    # At most ``sample`` rows, so the broadcast is small whatever the corpus.
    texts = known.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(turns), "doc_id").select("turn", "language", _packed("text").alias("packed")).collect()
    rows.sort(key=lambda row: (row["turn"], row["language"]))
    return fit([bytes(row["packed"]) for row in rows], [row["language"] for row in rows])


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", to: str = "language", score: str = "score") -> DataFrame:
    """The documents with their likeliest language and its score from 0 to 1, in columns ``to`` and ``score``.

    Whole texts are scored, however long.  Null texts and texts without a
    letter are of language ``und`` with score 0, as are all texts if the
    model knows no language.  Ties go to the first language by name; repeated rows
    are scored each.  Columns of the input that are called ``to`` or ``score`` are replaced.
    """
    @F.pandas_udf(StructType().add("language", "string").add("score", "double"))
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [np.empty((0, len(model.languages)))]
            for at in range(0, len(texts), ROWS_AT_ONCE):
                part = texts.iloc[at:at + ROWS_AT_ONCE]
                found.append(model.scores(presence(part, len(part))))
            scores = np.concatenate(found)
            yield pd.DataFrame({"language": np.array(model.languages, dtype=object)[scores.argmax(axis=1)],
                                "score": np.clip(scores.max(axis=1), 0, 1).astype(float)})

    others = [F.col(f"`{c}`") for c in docs.columns if c not in (to, score)]
    if not model.languages:
        return docs.select(*others, F.lit(UNKNOWN).alias(to), F.lit(0.0).alias(score))
    # The row is held in one column meanwhile, so its columns can have any names.
    found = docs.select(F.struct(*others).alias("row"), has_letter(text).alias("lettered"), scored(F.col(text)).alias("scored"))
    return found.select("row.*", F.when(F.col("lettered"), F.col("scored.language")).otherwise(UNKNOWN).alias(to),
                        F.when(F.col("lettered"), F.col("scored.score")).otherwise(0.0).alias(score))
