"""Near-duplicate passages between documents, found by the runs of words they share.

Two passages that are similar enough share a run of shingles that no edit
interrupts.  Each document is therefore represented by seeds: of the parts in
every run of that length, the one with the smallest hash.  Equal runs have
equal seeds, so documents with a common passage have a common seed, whichever
other documents have it too.

Each text is first compared with the first document of each of its seeds.  Seeds
that lie in no passage found with a document that has them too are then followed
to all other earlier documents.  So large families of near copies take few
comparisons, and a first document that lacks the passage hides no later one.
Copies of a text are not compared again: each is matched with the first one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.stored import in_parts, stored, temporary
from pollstar.llm.textops import SPACED, by_document, powers, shingle_hashes, span_hashes, word_hashes

SHINGLE = 5


def run_hashes(shingles: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` shingles, equal for equal runs."""
    prefix = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(shingles * powers(len(shingles)), dtype=np.uint64)])
    starts = np.arange(max(0, len(shingles) - length + 1))
    return span_hashes(prefix, starts, starts + length).view(np.int64)


def unbroken(least: int, similarity: float) -> int:
    """The length of the run of shingles that two similar passages of ``least`` shingles or more share.

    An edit takes at least ``SHINGLE - 1`` shingles from each passage, and all
    edits together at most ``1 - similarity`` of their union.  What is left is
    divided by the edits into one part more than there are edits.
    """
    lost = SHINGLE - 1
    shortest = least
    for edits in range(1, least + 1):
        length = max(least, int(np.ceil(edits * lost * (1 + similarity) / (1 - similarity + 1e-9))))
        shortest = min(shortest, -(-(length - edits * lost) // (edits + 1)))
    return max(2, shortest)


def seeds(shingles: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of a text, each once, with the start of its first and the end of its last place.

    Two texts with a common run of ``run`` shingles have a seed inside it in common.
    """
    size = run // 2
    parts, reached, width = run_hashes(shingles, size), 1, run - size + 1
    low = parts if len(parts) >= width else parts[:0]
    while len(low) and reached < width:
        step = min(reached, width - reached)
        low, reached = np.minimum(low[:-step], low[step:]), reached + step
    at = np.flatnonzero(np.isin(parts, low))
    found, first = np.unique(parts[at], return_index=True)
    last = len(at) - 1 - np.unique(parts[at][::-1], return_index=True)[1]
    return found, at[first], at[last] + size


def _dense_parts(known: np.ndarray, least: int, cost: float) -> list[tuple[int, int]]:
    """The longest parts of ``least`` shingles or more with at least ``cost`` known ones for each foreign one."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    if len(starts) == 0:
        return []
    gain = np.concatenate([[0], np.cumsum(np.where(known, 1.0, -cost))])
    top = np.maximum.accumulate(gain[ends][::-1])[::-1]
    last = ends[np.searchsorted(-top, 1e-6 - gain[starts], side="right") - 1]
    longer = last > np.concatenate([[0], np.maximum.accumulate(last)[:-1]])
    return [(int(s), int(e)) for s, e in zip(starts[longer], last[longer], strict=True) if e - s >= least]


def _closest(part: np.ndarray, other: np.ndarray, similarity: float) -> tuple[int, int, float]:
    """Where ``other`` is most like ``part``, and the Jaccard similarity there.

    Taking in more of ``other`` pays while it has more than ``similarity`` shingles of the part for each foreign one.
    """
    gain = np.concatenate([[0], np.cumsum(np.where(np.isin(other, part), 1, -similarity))])
    last = int((gain - np.minimum.accumulate(gain)).argmax())
    first = int(gain[:last + 1].argmin())
    mine, there = np.unique(part), np.unique(other[first:last])
    common = len(np.intersect1d(mine, there, assume_unique=True))
    return first, last, common / (len(mine) + len(there) - common)


def _equal_parts(a: np.ndarray, b: np.ndarray, least: int) -> list[tuple[int, int, int, int, float]]:
    """Parts of ``least`` shingles or more that are the same in both, neighbouring ones joined."""
    there, first = np.unique(run_hashes(b, least), return_index=True)
    mine = run_hashes(a, least)
    at = np.flatnonzero(np.isin(mine, there))
    to = first[np.searchsorted(there, mine[at])]
    edges = np.flatnonzero(np.diff(to - at, prepend=len(b) + 1) | (np.diff(at, prepend=-2) != 1))
    lasts = np.append(edges[1:], len(at)) - 1
    return [(int(at[i]), int(at[j]) + least, int(to[i]), int(to[j]) + least, 1.0) for i, j in zip(edges, lasts[:len(edges)], strict=True)]


def common_passages(a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Parts of ``a`` that ``b`` has too: (start, end, start and end in ``b``, Jaccard similarity).

    A part that is not similar enough as a whole is searched again for closer
    ones, down to the parts without any edit.
    """
    known, out, cost = np.isin(a, b), [], similarity / max(1 - similarity, 1e-9)
    failed: set[tuple[int, int]] = set()
    while True:
        parts = [(start, end) for start, end in _dense_parts(known, least, cost) if not any(s <= start and end <= e for s, e, *_ in out)]
        for start, end in parts:
            if (start, end) not in failed:
                first, last, jaccard = _closest(a[start:end], b, similarity)
                if jaccard >= similarity and last - first >= least:
                    out.append((start, end, first, last, jaccard))
                else:
                    failed.add((start, end))
        if failed.isdisjoint(parts):
            return out
        if cost > len(a):
            return out + [x for x in _equal_parts(a, b, least) if not any(s <= x[0] and x[1] <= e for s, e, *_ in out)]
        cost *= 1.25


def near_duplicate_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """Passages of ``words`` words or more that an earlier document also has, nearly or exactly.

    Returns doc_id, start, end, match_doc_id, match_start, match_end (words, end
    exclusive) and similarity, the Jaccard similarity of their five-word
    shingles.  A passage that several earlier documents have can have a row for
    some of them only, but its seeds all lie in passages that are returned.  Of
    texts with the same words, only the first is compared with others; each
    later one has a single row, which matches all of it with the first.

    Null, empty and shorter texts have none; rows with the same doc_id count as
    one document; other columns are ignored.
    """
    least = words - SHINGLE + 1
    run = unbroken(least, similarity)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def seeded(doc_id: int, text: str | None) -> tuple[np.ndarray, ...]:
        shingles = shingle_hashes(word_hashes(text, SPACED), SHINGLE)
        found, first, last = seeds(shingles if len(shingles) >= least else shingles[:0], run)
        whole = run_hashes(shingles, len(shingles))[0] if len(found) else 0
        size = np.zeros(len(found), dtype=np.int64)
        size[:1] = len(shingles) + SHINGLE - 1
        return found, np.full(len(found), whole), np.full(len(found), doc_id), first, last, size

    def meeting(rows: DataFrame) -> DataFrame:
        different = rows.groupBy("seed", "whole").agg(F.min(F.struct("doc_id", "first", "last")).alias("at")).select("seed", "at.*")
        earliest = different.groupBy("seed").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
        return different.join(earliest.drop("latest"), "seed")

    # ``size``, the number of words, stands with one seed of each document only
    rows = texts.mapInPandas(by_document(seeded, ["seed", "whole", "doc_id", "first", "last", "size"]),
                             "seed long, whole long, doc_id long, first int, last int, size int")
    with temporary(rows, "seeds") as rows:
        shared = in_parts(rows, "seed", meeting, "shared-seeds")
        sizes = rows.where("size > 0").select("whole", "doc_id", "size")
        copies = stored(sizes.join(sizes.groupBy("whole").agg(F.min("doc_id").alias("match_doc_id")), "whole")
                        .where("match_doc_id < doc_id").distinct(), "copied-texts")
    later = shared.where("earliest < doc_id")
    pairs = stored(later.select("doc_id", F.col("earliest").alias("match_doc_id")).distinct(), "first-pairs")
    found = _compared(texts, pairs, least, similarity)
    others = stored(_unsettled(later, shared, found).join(pairs, ["doc_id", "match_doc_id"], "left_anti"), "other-pairs")
    copied = copies.select("doc_id", F.lit(0).alias("start"), F.col("size").alias("end"), "match_doc_id", F.lit(0).alias("match_start"),
                           F.col("size").alias("match_end"), F.lit(1.0).alias("similarity"))
    return found.unionAll(_compared(texts, others, least, similarity)).unionAll(copied)


def _unsettled(later: DataFrame, shared: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of a document and every earlier one with the same seed, for seeds in no passage of two documents that have them."""
    holders = shared.select("seed", F.col("doc_id").alias("match_doc_id"))
    settled = (later.join(found.select("doc_id", "match_doc_id", "start", "end"), "doc_id")
               .where(f"start <= first and last + {SHINGLE - 1} <= end").select("seed", "doc_id", "match_doc_id")
               .join(holders, ["seed", "match_doc_id"], "left_semi"))
    return (later.select("seed", "doc_id").join(settled, ["seed", "doc_id"], "left_anti")
            .join(holders, "seed").where("match_doc_id < doc_id").select("doc_id", "match_doc_id").distinct())


def _shingled(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Shingles of every document that a pair needs."""
    def shingled(doc_id: int, text: str | None) -> tuple[np.ndarray, ...]:
        shingles = np.empty(1, dtype=object)
        shingles[0] = shingle_hashes(word_hashes(text, SPACED), SHINGLE).view(np.int64)
        return np.array([doc_id]), shingles

    wanted = pairs.select("doc_id").unionAll(pairs.select("match_doc_id")).distinct()
    return stored(texts.join(wanted, "doc_id", "left_semi").select("doc_id", "text")
                  .mapInPandas(by_document(shingled, ["doc_id", "shingles"], at_once=2_000), "doc_id long, shingles array<long>"), "shingled-texts")


def _compared(texts: DataFrame, pairs: DataFrame, least: int, similarity: float) -> DataFrame:
    """The common passages of every pair of documents."""
    @F.pandas_udf("array<struct<start:int,end:int,match_start:int,match_end:int,similarity:double>>")
    def compare(mine: pd.Series, other: pd.Series) -> pd.Series:
        names = ("start", "end", "match_start", "match_end", "similarity")
        return pd.Series([[dict(zip(names, x, strict=True)) for x in
                           common_passages(np.asarray(a).view(np.uint64), np.asarray(b).view(np.uint64), least, similarity)]
                          for a, b in zip(mine, other, strict=True)], dtype=object)

    shingled = _shingled(texts, pairs)
    joined = (pairs.join(shingled.withColumnRenamed("shingles", "mine"), "doc_id")
              .join(shingled.select(F.col("doc_id").alias("match_doc_id"), F.col("shingles").alias("other")), "match_doc_id"))
    more = SHINGLE - 1
    return stored(joined.select("doc_id", "match_doc_id", F.explode(compare("mine", "other")).alias("x"))
                  .select("doc_id", "x.start", (F.col("x.end") + more).alias("end"), "match_doc_id", "x.match_start",
                          (F.col("x.match_end") + more).alias("match_end"), "x.similarity").distinct(), "passages")
