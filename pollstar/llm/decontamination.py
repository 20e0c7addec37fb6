"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

A benchmark item is cut into windows of 13 consecutive words; a shorter item is
one window.  For windows of one length, a shift table tells from the last few
words under the search position how far it can jump; where it cannot, a bucket
of windows with the same ending is compared word by word.

The benchmark is searched in blocks of bounded size, so it need not fit into
one task's memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pollstar.llm.textops import ALNUM, shingle_hashes, word_hashes

WINDOW = 13
#: Words that index the shift table.
ENDING = 3
#: UTF-8 bytes of benchmark text that are searched for at once.
BLOCK_BYTES = 8_000_000

Item = tuple[str | None, str | None]


def _searcher(windows: dict[tuple[int, ...], set[str]], length: int) -> Callable[[list[int], np.ndarray], Iterator]:
    """Search for windows of one length; yields (start, items) of every occurrence."""
    ending = min(ENDING, length)
    shifts: dict[int, int] = {}
    buckets = defaultdict(list)
    for window in windows:
        blocks = shingle_hashes(np.array(window, dtype=np.uint64), ending).tolist()
        for at, block in enumerate(blocks):
            left = len(blocks) - 1 - at
            shifts[block] = min(shifts.get(block, left), left)
        buckets[blocks[-1]].append(window)
    far = length - ending + 1

    def search(words: list[int], hashes: np.ndarray) -> Iterator[tuple[int, set[str]]]:
        if len(words) < length:
            return
        blocks, at, get = shingle_hashes(hashes, ending).tolist(), length - ending, shifts.get
        while at < len(blocks):
            shift = get(blocks[at], far)
            if shift:
                at += shift
                continue
            start = at + ending - length
            here = tuple(words[start:start + length])
            for window in buckets[blocks[at]]:
                if window == here:
                    yield start, windows[window]
            at += 1

    return search


def finder(items: list[Item]) -> Callable[[str | None], tuple[int, list[tuple[int, int]], set[str]]]:
    """A function from a text to its number of words, its hit word spans and the items found."""
    by_length: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = word_hashes(text, ALNUM).tolist()
        length = min(WINDOW, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[at:at + length])].add(item)
    searchers = {length: _searcher(windows, length) for length, windows in by_length.items()}

    def find(text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        hashes = word_hashes(text, ALNUM)
        words, spans, found = hashes.tolist(), [], set()
        for length, search in searchers.items():
            for start, items in search(words, hashes):
                spans.append((start, start + length))
                found |= items
        return len(words), _united(spans), {i for i in found if i is not None}

    return find


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search(docs: DataFrame, items: list[Item]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("n_words long, spans array<struct<start:int,end:int>>, items array<string>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        find = finder(shared.value)
        for batch in texts:
            found = [find(t) for t in batch]
            yield pd.DataFrame({"n_words": pd.Series([n for n, _, _ in found], dtype="int64"),
                                "spans": [[{"start": s, "end": e} for s, e in spans] for _, spans, _ in found],
                                "items": [sorted(items) for _, _, items in found]})

    return docs.select("doc_id", "key", search("text").alias("found")).select("doc_id", "key", "found.*")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """doc_id, n_words, spans, items, n_hit and contaminated for every document.

    ``spans`` are the hit words (positions, end exclusive), ``items`` the
    benchmark items found, sorted as text.  A document is contaminated when
    hits cover at least a twentieth of its words.  Null texts have no words;
    an item without id counts as a hit but is not listed; repeated rows give a
    row each; an empty benchmark hits nothing; other columns are ignored.
    """
    wanted = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("key"))
    parts = []
    for block in range(blocks):
        items = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        parts.append(_search(texts, [(r["item"], r["text"]) for r in items]))
    found = parts[0] if blocks == 1 else _combined(parts)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (found.drop("key").withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


@F.pandas_udf(ArrayType(StructType().add("start", "integer").add("end", "integer")))
def _unite(spans: pd.Series) -> pd.Series:
    return pd.Series([[{"start": s, "end": e} for s, e in _united([(x["start"], x["end"]) for x in row])] for row in spans],
                     dtype=object)


def _combined(parts: list[DataFrame]) -> DataFrame:
    """One row per document from the results of several benchmark blocks."""
    copies = parts[0].groupBy("doc_id", "key").agg(F.count("*").alias("n"), F.first("n_words").alias("n_words"))
    hits = (reduce(DataFrame.unionAll, parts).where(F.size("spans") > 0).distinct().groupBy("doc_id", "key")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    joined = copies.alias("c").join(hits.alias("h"), F.col("c.doc_id").eqNullSafe(F.col("h.doc_id"))
                                    & (F.col("c.key") == F.col("h.key")), "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (joined.select("c.doc_id", "c.key", "n", "n_words", _unite(F.coalesce("spans", none)).alias("spans"),
                          F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .select("doc_id", "key", "n_words", "spans", "items", F.explode(F.sequence(F.lit(1), F.col("n")))).drop("col"))
