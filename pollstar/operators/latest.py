"""Last-record-wins selection and record histories.

A respondent may submit several times and a delivered line may arrive twice.
Copies share their position ``(source_file, line_no)`` and are equal in every
column, so either copy can stand for the position.  Distinct positions are
found with a shuffle on the position itself, which spreads evenly even when one
respondent is very hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pollstar.schema import FILE_ORDER, POSITION


def distinct_positions(records: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``; re-delivered copies dropped."""
    return records.dropDuplicates(list(POSITION))


def latest_per_key(records: DataFrame, key: str | list[str], columns: list[str],
                   order=FILE_ORDER, count_name: str | None = "records") -> DataFrame:
    """For each ``key`` (a column or several) the whole record that is last in ``order``.

    ``records`` may hold re-delivered copies (they are equal, so either one
    serves).  The winner is the first row of a window per key sorted by
    ``order`` descending; the filter on its row number is planned as a group
    limit that keeps one row per key in each task before the shuffle, so a
    hot key costs one row per task.  With ``count_name`` the number of
    distinct positions per key is added from a narrow two-level aggregation.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    winners = (records.select(*dict.fromkeys([*keys, *order, *columns]))
               .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n"))
    if not count_name:
        return winners
    counts = (records.select(*dict.fromkeys([*keys, *POSITION])).distinct()
              .groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)))
    return winners.join(counts, keys)


def versions(positions: DataFrame, key: str) -> DataFrame:
    """Number each key's positions 1, 2, ... in file order and mark the last.

    ``positions`` holds one row per ``(source_file, line_no)`` with
    ``exported_at``.  Files are numbered once in ``(exported_at, source_file)``
    order (one row per file), which makes the file order a single exact number
    ``file_number * 10^19 + line_no``; the version is then the key's position
    among the respondent's keys, computed with the skew-safe value positions,
    so even a respondent with a very large history is spread over tasks.
    """
    from pollstar.operators.ranking import value_positions

    files = positions.select("exported_at", "source_file").distinct()
    numbered = files.withColumn("_file", F.row_number().over(Window.orderBy("exported_at", "source_file")))
    # One row per export file: adaptive execution broadcasts it on its measured size.
    keyed = (positions.join(numbered, ["exported_at", "source_file"])
             .withColumn("_order", F.expr("cast(_file as decimal(18,0)) * 10000000000000000000 + line_no").cast("decimal(38,0)")))
    # The keyed positions are counted and then joined with the result: cut the lineage
    # once (in the session's shared checkpoint folder) instead of recomputing it.
    _ensure_checkpoint_dir(keyed)
    keyed = keyed.checkpoint()
    pos = value_positions(keyed, [key], "_order")
    return (keyed.join(pos, [key, "_order"])
            .withColumn("version", F.col("before") + 1)
            .withColumn("is_current", F.col("version") == F.col("group_n"))
            .drop("_file", "_order", "before", "group_n", "ties"))


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    """Make sure the session has its shared checkpoint folder (see ``session.shared_dir``)."""
    from pollstar.session import shared_dir
    shared_dir(df.sparkSession)
