"""Hard negatives: vectors that resemble an anchor, but less than its own kind does.

Anchors are linked by a minimum spanning tree, so each has a parent close to
it.  A row's score with an anchor then lies within (distance to the parent) x
(norm of the row) of its score with the parent.  Going down the tree, only rows
whose bounds reach into the wanted window are scored exactly; the others pass
their bounds on.

Anchors are sent to the rows in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollstar.llm.stored import stored

ANCHORS_AT_ONCE = 1024
ROWS_AT_ONCE = 2048
ROWS_PER_TASK = 16_384


def _matrix(vectors, width: int) -> np.ndarray:
    """Integer vectors as rows of one width: shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector[:width]
    return out


class AnchorTree:
    """Anchors in an order in which each follows its parent, with the distance between them."""

    def __init__(self, ids: list[int], labels: list, vectors: list[list[int]]):
        self.ids, self.labels = ids, labels
        self.vectors = _matrix(vectors, max(map(len, vectors), default=0))
        points = self.vectors.astype(np.float64)
        self.steps: list[tuple[int, int, float]] = []
        nearest, parent = np.full(len(ids), np.inf), np.full(len(ids), -1)
        for _ in ids:
            at = int(np.argmin(nearest)) if self.steps else 0
            self.steps.append((at, int(parent[at]), float(nearest[at])))
            distance = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
            closer = (distance < nearest) & (parent != -2)
            nearest[closer], parent[closer] = distance[closer], at
            nearest[at], parent[at] = np.inf, -2

    def scan(self, vectors: np.ndarray, choose: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Every anchor with the rows that ``choose`` takes by their bounds, and the exact scores of these."""
        largest = int(np.abs(vectors).max(initial=0)) * int(np.abs(self.vectors).max(initial=0)) * max(vectors.shape[1], 1)
        kind = np.float64 if largest < 1 << 53 else np.int64  # both are exact; the first is faster
        rows, anchors = vectors.astype(kind), self.vectors.astype(kind)
        norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        low, high = np.empty((2, len(self.ids), len(rows)))
        for at, parent, distance in self.steps:
            if parent < 0:
                low[at] = high[at] = rows @ anchors[at]
            else:
                reach = distance * norms * (1 + 1e-9) + 1
                low[at], high[at] = low[parent] - reach, high[parent] + reach
            taken = choose(at, low[at], high[at])
            scores = rows[taken] @ anchors[at]
            low[at, taken] = high[at, taken] = scores
            yield at, taken, scores.astype(np.int64)


def _search(rows: DataFrame, tree: AnchorTree, windows: list[list[tuple[int, int, int]]] | None, k: int) -> DataFrame:
    """anchor_id, positive_id, vec_id, score: the best ``k`` rows of every few thousand for each anchor.

    Without ``windows`` these are rows of the anchor's label.  Otherwise they
    have another label and a score within the windows (positive id, lowest and highest score) of the anchor.
    """
    sent = rows.sparkSession.sparkContext.broadcast((tree, windows))

    def best(block: pd.DataFrame) -> pd.DataFrame:
        tree, windows = sent.value
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()

        def choose(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = labels == tree.labels[at]
            if windows is None:
                same &= ids != tree.ids[at]
                least = np.partition(low[same], -k)[-k] if same.sum() > k else -np.inf
                return np.flatnonzero(same & (high >= least))
            within = np.zeros(len(ids), dtype=bool)
            for _, lowest, highest in windows[at]:
                within |= (high >= lowest) & (low <= highest)
            return np.flatnonzero(within & ~same & (ids != tree.ids[at]))

        keys, found, values = [], [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for at, taken, scores in tree.scan(_matrix(block["vector"], tree.vectors.shape[1]), choose):
            for positive, lowest, highest in [(-1, -np.inf, np.inf)] if windows is None else windows[at]:
                inside = np.flatnonzero((scores >= lowest) & (scores <= highest))
                first = inside[np.lexsort((ids[taken[inside]], -scores[inside]))[:k]]
                keys += [(tree.ids[at], positive)] * len(first)
                found.append(ids[taken[first]])
                values.append(scores[first])
        keys = np.array(keys, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"anchor_id": keys[:, 0], "positive_id": keys[:, 1],
                             "vec_id": np.concatenate(found), "score": np.concatenate(values)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                yield best(batch.iloc[at:at + ROWS_AT_ONCE])

    found = rows.mapInPandas(run, "anchor_id long, positive_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Both tables have vec_id, vector (integers) and label.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    inner products; for each, the ``negatives`` best rows of other labels
    are given whose score is ``least_percent`` to ``most_percent`` of the
    positive's.  Ties go to the smaller id.

    Rows with a null id, vector or label take no part.  Of rows that share an
    id one is used: the least by label and vector.  Vectors of other
    lengths count as ending in zeros.  Either table may be empty.
    """
    def once(table: DataFrame) -> DataFrame:
        filled = table.where("vec_id is not null and vector is not null and label is not null")
        return filled.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.label", "v.vector")

    rows, asked = stored(once(vectors), "vectors"), stored(once(anchors), "anchors")
    rows = rows.repartition(max(1, -(-rows.count() // ROWS_PER_TASK)))
    blocks = max(1, -(-asked.count() // ANCHORS_AT_ONCE))
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        tree = AnchorTree([r["vec_id"] for r in part], [r["label"] for r in part], [r["vector"] for r in part])
        # At most ``positives`` rows for each anchor of the block.
        best = _search(rows, tree, None, positives).select("anchor_id", "vec_id", "score").collect()
        windows: dict[int, list[tuple[int, int, int]]] = {i: [] for i in tree.ids}
        for r in best:
            lowest, highest = -(-least_percent * r["score"] // 100), most_percent * r["score"] // 100
            if lowest <= highest:
                windows[r["anchor_id"]].append((r["vec_id"], lowest, highest))
        scores = rows.sparkSession.createDataFrame([tuple(r) for r in best], "anchor_id long, positive_id long, positive_score long")
        found.append(stored(_search(rows, tree, [windows[i] for i in tree.ids], negatives)
                            .join(F.broadcast(scores), ["anchor_id", "positive_id"]), "negatives"))
    return reduce(DataFrame.unionAll, found).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
