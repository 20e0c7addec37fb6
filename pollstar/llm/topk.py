"""Exact search for the highest inner products with a bit-sliced index.

Vectors are integers.  Every block of rows is turned into bitmaps: one slice
per component and binary digit.  For a query, the slices of all components are
added with bitmap arithmetic, leaving out the lowest digits.  Going from the
most significant slice of the sum downward gives the score that a row needs;
the few rows within the error of the left-out digits are scored exactly.

The queries are sent to the rows in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollstar.llm.stored import stored

QUERIES_AT_ONCE = 4096
ROWS_AT_ONCE = 16_384
#: Lowest binary digits of a component that the sums leave out.
LEFT_OUT = 2


class BitSlicedBlock:
    """Integer vectors of some rows as bitmaps."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        above = vectors - vectors.min(axis=0, initial=0)
        self.digits = max(int(above.max(initial=0)).bit_length(), LEFT_OUT + 1)
        rows = -(-len(ids) // 64) * 64
        bits = np.zeros((vectors.shape[1], self.digits, rows), dtype=np.uint8)
        for digit in range(self.digits):
            bits[:, digit, :len(ids)] = ((above >> digit) & 1).T
        slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.valid = self._packed(np.ones(len(ids), dtype=bool))
        #: For a negative factor the slices are inverted: -q * v is q * (top - v) but for a constant.
        self.slices = np.stack([slices, ~slices])

    def _packed(self, flags: np.ndarray) -> np.ndarray:
        """A bitmap of some rows."""
        out = np.zeros(-(-len(flags) // 64) * 8, dtype=np.uint8)
        bits = np.packbits(flags, bitorder="little")
        out[:len(bits)] = bits
        return out.view(np.uint64)

    def _sum(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the score of every row, lowest first, but for a constant and the digits left out."""
        columns: list[list[np.ndarray]] = [[] for _ in range(self.digits + 1)]
        size = np.abs(query)
        inverted = (query < 0).astype(np.intp)
        for shift in range(int(size.max(initial=0)).bit_length()):
            parts = np.flatnonzero((size >> shift) & 1)
            if not len(parts):
                continue
            while len(columns) < self.digits + shift + 1:
                columns.append([])
            for digit in range(LEFT_OUT, self.digits):
                columns[digit + shift].append(self.slices[inverted[parts], parts, digit])
        out, at = [], 0
        while at < len(columns):
            rows = np.concatenate(columns[at]) if columns[at] else np.zeros((1, len(self.valid)), dtype=np.uint64)
            while len(rows) > 1:
                third = max(len(rows) // 3, 1)
                a, b = rows[:third], rows[third:2 * third]
                if len(rows) == 2:
                    total, carry, rest = a ^ b, a & b, rows[2:]
                else:
                    c, either = rows[2 * third:3 * third], a ^ b
                    total, carry, rest = either ^ c, (a & b) | (either & c), rows[3 * third:]
                if at + 1 == len(columns):
                    columns.append([])
                columns[at + 1].append(carry)
                rows = np.concatenate([total, rest]) if len(rest) else total
            out.append(rows[0])
            at += 1
        return out

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best rows other than ``own``, ties to smaller ids."""
        rows = np.flatnonzero(self.ids != own)
        if len(rows) > k:
            sums = self._sum(query)
            others = self.valid & ~self._packed(self.ids == own)
            among, wanted, least = others, k, 0
            for at in range(len(sums) - 1, -1, -1):
                high = among & sums[at]
                n = int(np.bitwise_count(high).sum())
                if n >= wanted:
                    among, least = high, least | 1 << at
                else:
                    among, wanted = among & ~sums[at], wanted - n
            least = max(least - (2**LEFT_OUT - 1) * int(np.abs(query).sum()), 0)
            above, level = np.zeros_like(others), others
            for at in range(len(sums) - 1, -1, -1):
                if least >> at & 1:
                    level = level & sums[at]
                else:
                    above, level = above | (level & sums[at]), level & ~sums[at]
            rows = np.flatnonzero(np.unpackbits((above | level).view(np.uint8), bitorder="little"))
        scores = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def _matrix(vectors: Iterable, width: int) -> np.ndarray:
    """Vectors as rows of one width: shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v[:width]
    return out


def scaled_vectors(table: DataFrame, scale: float = 256.0, vec_id: str = "vec_id",
                   vector: str = "embedding") -> DataFrame:
    """vec_id and vector with every component x as floor(scale * x).

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    x = F.col(vector).cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (table.where(x.isNotNull() & ~odd)
            .select(F.col(vec_id).alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows of ``vectors`` with the highest inner product.

    Both tables have vec_id and vector (integers).  Rows with the query's own
    id are no candidates, however many there are; ties go to the smaller id.  Vectors of other lengths
    count as ending in zeros.  Either table may be empty.
    """
    rows, n_queries = stored(vectors.select("vec_id", "vector"), "vectors"), queries.count()
    parts = max(1, -(-rows.count() // ROWS_AT_ONCE))
    rows = rows.repartition(parts)
    blocks = max(1, -(-n_queries // QUERIES_AT_ONCE))
    found = []
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").collect()
        found.append(_search(rows, [(q["vec_id"], q["vector"]) for q in asked], k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(rows: DataFrame, queries: list[tuple[int, list[int]]], k: int) -> DataFrame:
    width = max((len(v) for _, v in queries), default=0)
    asked = rows.sparkSession.sparkContext.broadcast(
        (np.array([i for i, _ in queries], dtype=np.int64), _matrix([v for _, v in queries], width)))

    def best_of(block: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(block)
        index = BitSlicedBlock(table["vec_id"].to_numpy(), _matrix(table["vector"], width))
        for own, query in zip(*asked.value, strict=True):
            ids, scores = index.top(query, own, k)
            yield pd.DataFrame({"query_id": np.full(len(ids), own), "vec_id": ids, "score": scores})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, n = [], 0
        for batch in batches:
            block.append(batch)
            n += len(batch)
            if n >= ROWS_AT_ONCE and len(asked.value[0]):
                yield pd.concat(best_of(block))
                block, n = [], 0
        if n and len(asked.value[0]):
            yield pd.concat(best_of(block))

    return rows.mapInPandas(search, "query_id long, vec_id long, score long")
