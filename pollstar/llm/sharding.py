"""Shards of nearly equal bytes by sampled splitters.

Records are ordered by a hash of their text and, among equal texts, by a hash
of their id.  A size-weighted sample of the text hashes gives quantile
boundaries; the records are range-partitioned at them, and a text hash that
fills several ranges on its own (a text with very many copies) is subdivided
by id.  Exact byte counts of the ranges then place the cuts between shards.

Everything is a DataFrame expression.  The driver sees only the boundaries
and one row per cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollstar.llm.stored import stored

#: Rows that one range holds on average, at most.
RANGE_ROWS = 500_000
#: Ranges per shard, at least, and sampled keys per range.
RANGES_PER_SHARD, SAMPLED_PER_RANGE = 16, 64
#: A cut moves to the edge of a group of equal texts if that is at most this share of a shard away.
KEEP_TOGETHER = 0.01

_LOWEST = -(1 << 63)


@dataclass(frozen=True)
class Cut:
    """A shard starts at the first record whose (text hash, id hash) is not below these."""
    key: int
    tie: int


def text_key(text: str) -> Column:
    """A 53-bit hash: quantiles are computed as floating-point numbers, which hold no more bits."""
    return F.shiftright(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 11)


def id_key(doc_id: str) -> Column:
    return F.xxhash64(F.col(doc_id))


def _longs(values: list[int]) -> Column:
    """A constant array, sent as one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _ranges(rows: DataFrame, n_ranges: int, count: int, total: int) -> DataFrame:
    """Add ``range``: ranges in key order, none with many more bytes or rows than others.

    A record's chance to be sampled is half by its share of bytes, half by its share of rows.
    """
    rate = SAMPLED_PER_RANGE * n_ranges / max(2 * total, 1)
    chance = F.pmod(F.xxhash64("tie", "key"), F.lit(1 << 30)) / float(1 << 30)
    drawn = F.floor((F.col("size") + total / max(count, 1)) * rate + chance).cast("int")
    sample = rows.select("key", drawn.alias("n")).where("n > 0").select(
        "key", F.explode(F.sequence(F.lit(1), F.col("n"))))
    shares = F.array(*[F.lit(i / n_ranges) for i in range(1, n_ranges)])
    found = sample.agg(F.percentile_approx("key", shares, 20 * n_ranges)).first()[0] or []
    bounds = sorted(set(found))
    if not bounds:
        return rows.withColumn("range", F.lit(0))
    pieces = [1] + [found.count(b) for b in bounds]
    firsts, at = [], 0
    for n in pieces:
        firsts.append(at)
        at += n + (n > 1)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = _longs(bounds)
    above = F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda low, step: F.when((low + step <= len(bounds)) & (F.get(table, low + step - 1) <= F.col("key")),
                                 low + step).otherwise(low))
    n = F.get(_longs(pieces), F.col("above"))
    alone = (F.col("above") > 0) & (F.get(table, F.col("above") - 1) == F.col("key"))
    piece = F.floor((F.col("tie") / float(1 << 64) + 0.5) * n)
    inside = F.when(n == 1, F.lit(0)).when(alone, F.least(piece, n - 1)).otherwise(n)
    return (rows.withColumn("above", above)
            .withColumn("range", (F.get(_longs(firsts), F.col("above")) + inside).cast("int")).drop("above"))


def place(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, list[Cut]]:
    """Order all records and choose the cuts between ``shards`` shards.

    Returns the records (doc_id, size, text_crc32, key, tie, index, before:
    records and bytes ahead of them) and the cuts.  A record's size is the
    UTF-8 length of its text plus one; a null text has length 0.
    """
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        text_key(text).alias("key"), id_key(doc_id).alias("tie")), "shard-keys")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranged = _ranges(rows, max(RANGES_PER_SHARD * shards, -(-count // RANGE_ROWS)), count, total)
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("range").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
               .select("range", F.coalesce(F.sum("b").over(ahead), F.lit(0)).alias("b"),
                       F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("n")))
    within = Window.partitionBy("range").orderBy("key", "tie", "doc_id", "size")
    placed = stored(
        ranged.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(within))
        .join(offsets, "range")
        .select("doc_id", "size", "text_crc32", "key", "tie", (F.col("n") + F.col("nth") - 1).alias("index"),
                (F.col("b") + F.col("upto") - F.col("size")).alias("before")), "shard-order")
    return placed, _cuts(placed, shards, total)


def _cuts(placed: DataFrame, shards: int, total: int) -> list[Cut]:
    wanted = [total * j // shards for j in range(1, shards)]
    end = F.col("before") + F.col("size")
    holds = F.lit(False)
    for at in wanted:
        holds = holds | ((F.col("before") <= at) & (end > at))
    at_cut = placed.where(holds).select("key", "tie", "before", "size").collect()
    groups = {r["key"]: r for r in placed.where(F.col("key").isin([r["key"] for r in at_cut]))
              .groupBy("key").agg(F.min("before").alias("start"), F.max(end).alias("end")).collect()}
    cuts = []
    for at in wanted:
        row = next((r for r in at_cut if r["before"] <= at < r["before"] + r["size"]), None)
        if row is None:
            continue
        group = groups[row["key"]]
        near = min((group["start"], group["end"]), key=lambda edge: abs(edge - at))
        if abs(near - at) > KEEP_TOGETHER * total / shards and group["end"] - group["start"] > row["size"]:
            cuts.append(Cut(row["key"], row["tie"]))
        elif near == group["start"]:
            cuts.append(Cut(row["key"], _LOWEST))
        else:
            cuts.append(Cut(row["key"] + 1, _LOWEST))
    return cuts


def shard_of(cuts: list[Cut], key: Column, tie: Column) -> Column:
    """The shard of a record: the number of cuts at or before it."""
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + ((key > cut.key) | ((key == cut.key) & (tie >= cut.tie))).cast("int")
    return shard


def shard_slots(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per record: doc_id, size, text_crc32, shard and its gapless slot in the shard.

    Repeated rows get a slot each; an empty table gives an empty result;
    other columns are ignored.
    """
    placed, cuts = place(docs, shards, doc_id, text)
    numbered = placed.withColumn("shard", shard_of(cuts, F.col("key"), F.col("tie")))
    firsts = {r["shard"]: r["first"] for r in numbered.groupBy("shard").agg(F.min("index").alias("first")).collect()}
    first = F.lit(0)
    for shard, at in firsts.items():
        first = F.when(F.col("shard") == shard, F.lit(at)).otherwise(first)
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("index") - first).alias("slot"))


def add_shard(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text",
              to: str = "shard") -> DataFrame:
    """The records themselves with their shard in column ``to`` (replaced if it exists).

    Equal rows stay together.
    """
    _, cuts = place(docs, shards, doc_id, text)
    return docs.withColumn(to, shard_of(cuts, text_key(text), id_key(doc_id)))
