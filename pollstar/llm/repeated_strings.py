"""Remove long strings that occurred before, over whole texts as bytes.

A position is ranked by the string that starts there, over growing lengths; a
position whose rank is unique cannot start a repeated string and is done.
Ranks are hashes of the strings.  So the rank over twice the length, which is
that of the pair (rank here, rank one length further), is formed where the text
is, and Spark only has to bring equal ranks together.

To keep the work in proportion to what is repeated, the first ranks are taken
at anchors only.  The anchor of a string of the wanted length is its piece of
``ANCHOR`` bytes with the smallest hash, so equal strings have equal anchors:

1. Anchors whose piece is unique are done, with all strings around them.
2. The strings around one anchor form a stretch.  A stretch that occurred
   before is a repetition as a whole.
3. For first occurrences of stretches whose anchor has other stretches too,
   each string is ranked by doubling up to the wanted length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.stored import in_parts, stored, temporary
from pollstar.llm.textops import by_document, mix, powers, prefix_hashes, span_hashes, utf8

ANCHOR = 32
_U = np.uint64


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor rank, stretch rank, first string start and number of strings of every stretch."""
    anchor = min(ANCHOR, length)
    width = length - anchor + 1
    strings = len(data) - length + 1
    if strings < 1:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    prefix = prefix_hashes(data)
    pieces = (prefix[anchor:] - prefix[:-anchor]) * powers(len(prefix) - anchor, "down")
    pieces = (pieces ^ (pieces >> _U(32))) * _U(0xD6E8FEB86659FD93)
    # High half: hash; low half: position, so that the first of equal pieces is the smallest.
    order = (pieces >> _U(32) << _U(32)) | np.arange(len(pieces), dtype=np.uint64)
    # Smallest of every ``width`` neighbours, from running minima inside blocks of that size.
    padded = np.full(-(-len(order) // width) * width, ~_U(0))
    padded[:len(order)] = order
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(back[:strings], ahead[width - 1:width - 1 + strings]) & _U(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    counts = np.diff(np.append(starts, strings))
    at = at[starts]
    whole = span_hashes(prefix, starts, starts + counts - 1 + length)
    return span_hashes(prefix, at, at + anchor), mix(whole + (at - starts).astype(np.uint64)), starts, counts


def doubled_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the string of ``length`` bytes at every position, from ranks over growing lengths."""
    ranks, size = mix(data.astype(np.uint64) + _U(1)), 1
    while size < length:
        step = min(size, length - size)  # the last pair may overlap
        ranks = mix(ranks[:len(ranks) - step] * _U(0x9E3779B97F4A7C15) + mix(ranks[step:] + _U(step)))
        size += step
    return ranks


def _with_first(rows: DataFrame, rank: str) -> DataFrame:
    """Rows whose rank occurs more than once; ``again`` tells whether it occurred before (doc_id, start)."""
    firsts = stored(rows.groupBy(rank).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
                    .where("n > 1").select(rank, "first"), "ranks")
    return rows.join(firsts, rank).withColumn("again", F.col("first") < F.struct("doc_id", "start")).drop("first")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """doc_id, start, end of byte spans covered by strings that occurred before; they may overlap.

    ``texts`` has doc_id and text.
    """
    def anchored(doc_id: int, text: str | None) -> tuple[np.ndarray, ...]:
        anchor, stretch, start, count = stretches(utf8(text), length)
        return anchor.view(np.int64), stretch.view(np.int64), np.full(len(start), doc_id), start, count

    def shared(rows: DataFrame) -> DataFrame:
        anchors = (rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("stretch").alias("a"), F.max("stretch").alias("b"))
                   .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("varied")))
        return rows.join(stored(anchors, "shared-anchors"), "anchor").drop("anchor")

    anchors = texts.mapInPandas(by_document(anchored, ["anchor", "stretch", "doc_id", "start", "count"]),
                                "anchor long, stretch long, doc_id long, start int, count int")
    with temporary(anchors, "anchors") as anchors:
        rows = in_parts(anchors, "anchor", shared, "stretches")
    known = _with_first(rows, "stretch")
    whole = stored(known.where("again").select("doc_id", "start", (F.col("start") + F.col("count") - 1 + length).alias("end")),
                   "repeated-stretches")
    # First occurrences, also of stretches that occur once, are looked at string by string.
    new = (rows.where("varied").groupBy("stretch").agg(F.min(F.struct("doc_id", "start", "count")).alias("first"))
           .groupBy("first.doc_id").agg(F.collect_list(F.struct("first.start", "first.count")).alias("parts")))

    def ranked(doc_id: int, text: str | None, parts: np.ndarray) -> tuple[np.ndarray, ...]:
        starts = np.concatenate([np.arange(p["start"], p["start"] + p["count"]) for p in parts])
        return doubled_ranks(utf8(text), length)[starts].view(np.int64), np.full(len(starts), doc_id), starts

    strings = (texts.join(new, "doc_id").select("doc_id", "text", "parts")
               .mapInPandas(by_document(ranked, ["rank", "doc_id", "start"]), "rank long, doc_id long, start int"))
    with temporary(strings, "strings") as strings:
        single = in_parts(strings, "rank", lambda rows: _with_first(rows, "rank").where("again")
                          .select("doc_id", "start", (F.col("start") + length).alias("end")), "repeated-strings")
    return whole.unionAll(single)


def remove_repeated_strings(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, removed (byte spans, end exclusive) and kept (the other bytes) of every document.

    Removed is every byte covered by a string of ``length`` bytes that also
    starts earlier: in a document with a smaller doc_id or further ahead in the
    same one.  Null texts are empty; shorter texts stay whole; rows with the
    same doc_id count as one document; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    spans = (repeated_spans(texts, length).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    @F.pandas_udf("n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans, strict=True):
            data = utf8(text)
            depth = np.zeros(len(data) + 2, dtype=np.int32)
            if found is not None and len(found):
                np.add.at(depth, [s["start"] + 1 for s in found], 1)
                np.add.at(depth, [s["end"] + 1 for s in found], -1)
            gone = np.cumsum(depth) > 0
            edges = np.flatnonzero(np.diff(gone)).tolist()
            out.append((len(data), [{"start": s, "end": e} for s, e in zip(edges[0::2], edges[1::2], strict=True)],
                        data[~gone[1:-1]].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "removed", "kept"])

    return (texts.join(stored(spans, "repeated-spans"), "doc_id", "left")
            .select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*"))
