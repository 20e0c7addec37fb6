"""Constraint checks for raw batches and for the stored star.

Spark's Parquet tables enforce neither keys nor lengths, so the limits of the
star are checked as jobs: ``raw_violations`` before a load writes anything,
``star_violations`` on a stored star.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from pollstar.schema import (AGE_MAX_CHARS, DIMENSIONS, LABEL_MAX_CHARS, LONG_TEXT_COLUMNS,
                             TEXT_MAX_CHARS)


def _too_long(col: str, limit: int):
    return F.coalesce(F.length(col) > limit, F.lit(False))


def raw_violations(typed: DataFrame) -> DataFrame:
    """``(source_file, line_no, rule)`` per typed record and broken limit.

    The label rule applies to every record (dimensions take labels from all
    records); the others to accepted records only.
    """
    label_long = reduce(lambda a, b: a | b,
                        [_too_long(spec[0], LABEL_MAX_CHARS) for spec in DIMENSIONS.values()])
    text_long = reduce(lambda a, b: a | b, [_too_long(c, TEXT_MAX_CHARS) for c in LONG_TEXT_COLUMNS])
    acc = F.col("accepted")
    rules = F.array_compact(F.array(
        F.when(label_long, F.lit("label_too_long")),
        F.when(acc & _too_long("age", AGE_MAX_CHARS), F.lit("age_too_long")),
        F.when(acc & text_long, F.lit("text_too_long")),
        F.when(acc & F.col("comp_overflow"), F.lit("comp_overflow")),
        F.when(acc & F.col("years_overflow"), F.lit("years_overflow"))))
    return typed.select("source_file", "line_no", F.explode(rules).alias("rule"))


def _entry(rule: str, key, of: str = ""):
    """One thing to count about a row: the rule it bears on, the column it is about and the key to report."""
    return F.struct(F.lit(rule).alias("rule"), F.lit(of).alias("of"), key.cast("string").alias("key_value"))


def _tallied(df: DataFrame, table: str, entries: list) -> DataFrame:
    """Rows per entry of a table, from one pass over it."""
    return (df.select(F.explode(F.array_compact(F.array(*entries))).alias("e"))
            .groupBy("e.rule", "e.of", "e.key_value").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("table_name", F.lit(table)))


def star_violations(countries: DataFrame, employment: DataFrame, dev_types: DataFrame,
                    facts: DataFrame) -> DataFrame:
    """Every violation of keys, required columns, references and limits.

    Each table is read once for its own rules: a row gives one entry per key and
    per broken limit, and entries are counted map-side.  Keys that occur once
    and references that a dimension knows are then no violations.
    """
    none = F.lit(None).cast("string")
    parts, known = [], []
    entries = [F.when(F.col("response_id").isNotNull(), _entry("duplicate_key", F.col("response_id"))),
               F.when(F.col("response_id").isNull() | F.col("country_id").isNull(), _entry("null_required", none))]
    for df, (_, table, id_col, label_col) in zip((countries, employment, dev_types), DIMENSIONS.values(), strict=True):
        parts.append(_tallied(df, table, [
            *[F.when(F.col(c).isNotNull(), _entry("duplicate_key", F.col(c), c)) for c in (id_col, label_col)],
            F.when(F.col(id_col).isNull() | F.col(label_col).isNull(), _entry("null_required", none)),
            F.when(_too_long(label_col, LABEL_MAX_CHARS), _entry("too_long", F.col(id_col)))]))
        reference = F.concat(F.lit(id_col + "="), F.col(id_col).cast("string"))
        entries.append(F.when(F.col(id_col).isNotNull(), _entry("dangling_reference", reference)))
        known.append(df.select(F.lit("dangling_reference").alias("rule"), reference.alias("key_value")))
    for c, limit in [("age", AGE_MAX_CHARS)] + [(c, TEXT_MAX_CHARS) for c in LONG_TEXT_COLUMNS]:
        entries.append(F.when(_too_long(c, limit), _entry("too_long", F.col("response_id"), c)))
    members = reduce(DataFrame.unionByName, known)
    parts.append(_tallied(facts, "response_facts", entries).join(members, ["rule", "key_value"], "left_anti"))
    broken = reduce(DataFrame.unionByName, parts).where((F.col("rule") != "duplicate_key") | (F.col("count") > 1))
    # Values that are too long are listed one by one.
    times = F.when(F.col("rule") == "too_long", F.col("count")).otherwise(F.lit(1)).cast("int")
    return (broken.withColumn("_", F.explode(F.array_repeat(F.lit(1), times)))
            .select("rule", "table_name", "key_value",
                    F.when(F.col("rule") == "too_long", F.lit(1)).otherwise(F.col("count")).cast("bigint").alias("count")))
