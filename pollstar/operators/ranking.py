"""Ranks, percent ranks and top-k lists that stay balanced under skew.

A group (a country, a years value) can hold a large share of all rows.  A
window over raw rows would put such a group into one task, so positions are
computed on pre-aggregated ``(group, value, ties)`` rows instead: the count
aggregates map-side, the counts are range-partitioned by group and value and
summed range by range, and the result is joined back on ``(group, value)``
(adaptive execution splits a skewed join partition or broadcasts a small side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pollstar.session import new_work_dir


def _order(col: str, descending: bool, collation: str | None = None) -> Column:
    c = F.collate(F.col(col), collation) if collation else F.col(col)
    return c.desc() if descending else c.asc()


def value_positions(df: DataFrame, groups: list[str], value: str, descending: bool = False) -> DataFrame:
    """Per distinct ``(groups, value)``: ``ties``, ``before`` and ``group_n``.

    ``before`` is the number of rows of the group that sort strictly before the
    value (lower when ascending, higher when descending); ``group_n`` the rows of
    the group.

    The input is read once: its counts per ``(groups, value)`` are cut into
    ranges in that order and written to the shared folder with the number of
    their range.  A group of any size then spans as many ranges as it needs;
    each range is summed on its own, and a window over one total per group and
    range tells what lies ahead of it.
    """
    spark = df.sparkSession
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("ties"))
    ranged = counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id())
    path = new_work_dir(spark, "value-counts")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)

    in_range = (Window.partitionBy(*groups, "_range").orderBy(F.col(value).asc())
                .rowsBetween(Window.unboundedPreceding, -1))
    ranges_before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy(*groups, "_range").agg(F.sum("ties").alias("_n"))
              .select(*groups, "_range", F.coalesce(F.sum("_n").over(ranges_before), F.lit(0)).alias("_ahead"),
                      F.sum("_n").over(Window.partitionBy(*groups)).alias("group_n")))
    below = F.col("_ahead") + F.coalesce(F.col("_inside"), F.lit(0))
    before = (F.col("group_n") - below - F.col("ties")) if descending else below
    return (ranged.withColumn("_inside", F.sum("ties").over(in_range)).join(totals, [*groups, "_range"])
            .select(*groups, value, "ties", before.cast("bigint").alias("before"), F.col("group_n").cast("bigint")))


def with_positions(df: DataFrame, groups: list[str], value: str, descending: bool = False) -> DataFrame:
    """``df`` with ``before`` and ``group_n`` of its own ``(groups, value)``."""
    pos = value_positions(df, groups, value, descending).drop("ties")
    return df.join(pos, [*groups, value])


def group_totals(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``df`` with its group's ``peer_sum`` and ``peers`` (map-side aggregated)."""
    totals = df.groupBy(*groups).agg(F.sum(value).alias("peer_sum"), F.count(F.lit(1)).alias("peers"))
    return df.join(totals, groups)


def top_k_per_group(counts: DataFrame, groups: list[str], count_col: str, name_col: str, k: int,
                    rank_name: str = "technology_rank", collation: str | None = None) -> DataFrame:
    """At most ``k`` rows per group by ``count_col`` descending, then name.

    Ties at the cut are cut.  The filter on the row number becomes a
    per-partition group limit before the window's shuffle completes.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(count_col).desc(), _order(name_col, False, collation))
    return (counts.withColumn(rank_name, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank_name) <= k))


def rank_all(counts: DataFrame, count_col: str, name_col: str, rank_name: str = "technology_rank",
             collation: str | None = None) -> DataFrame:
    """Number every row by ``count_col`` descending, then name (no cut)."""
    w = Window.orderBy(F.col(count_col).desc(), _order(name_col, False, collation))
    return counts.withColumn(rank_name, F.row_number().over(w).cast("bigint"))


def top_k_global(counts: DataFrame, count_col: str, name_col: str, k: int,
                 rank_name: str = "technology_rank", collation: str | None = None) -> DataFrame:
    """The ``k`` first rows overall by ``count_col`` descending, then name.

    ``orderBy().limit()`` keeps a partial top-k per task before the final
    merge, so no task sees more than ``k`` rows per input partition.
    """
    top = counts.orderBy(F.col(count_col).desc(), _order(name_col, False, collation)).limit(k)
    return rank_all(top, count_col, name_col, rank_name, collation)


def least_at_half(df: DataFrame, groups: list[str], value: str, out: str = "median") -> DataFrame:
    """Per group, the least ``value`` with at least half of the rows at or below it."""
    pos = value_positions(df, groups, value, descending=False)
    at_or_below = F.col("before") + F.col("ties")
    return (pos.where(at_or_below * 2 >= F.col("group_n"))
            .groupBy(*groups).agg(F.min(value).alias(out)))


def interpolated_quantiles(df: DataFrame, groups: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Per group, exact quantiles as doubles: one column per name in ``shares``.

    A quantile between two rows in order is interpolated linearly.
    """
    pos = value_positions(df, groups, value)
    found, out = [], []
    for name, share in shares.items():
        at = F.lit(float(share)) * (F.col("group_n") - 1)
        for side, row in (("low", F.floor(at)), ("high", F.ceil(at))):
            holds = (F.col("before") <= row) & (row < F.col("before") + F.col("ties"))
            found.append(F.max(F.when(holds, F.col(value).cast("double"))).alias(f"_{name}_{side}"))
        found.append(F.max(at - F.floor(at)).alias(f"_{name}_part"))
        low, high, part = (F.col(f"_{name}_{x}") for x in ("low", "high", "part"))
        out.append(F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name))
    return pos.groupBy(*groups).agg(*found).select(*groups, *out)
