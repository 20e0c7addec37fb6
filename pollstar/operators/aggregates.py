"""Aggregation helpers that stay balanced when one group is very large."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def count_distinct_by(df: DataFrame, groups: list[str], cols: list[str], name: str) -> DataFrame:
    """``(groups, name)`` with the number of distinct non-null ``cols`` per group.

    De-duplicating on ``groups + cols`` first shuffles on all of those keys,
    which spreads a hot group over many tasks; the second, map-side aggregated
    count is small.
    """
    keyed = df.select(*groups, *cols).where(
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return keyed.distinct().groupBy(*groups).agg(F.count(F.lit(1)).alias(name))


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row.

    The parts are unioned with missing columns as null and folded with ``max``,
    so the plan stays lazy and needs no join.
    """
    cols: list[str] = []
    for p in parts:
        cols += [c for c in p.columns if c not in cols]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return unioned.agg(*[F.max(c).alias(c) for c in cols])
