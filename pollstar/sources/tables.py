"""Parquet table readers.

A table folder holds one ``<name>.parquet`` entry per table.  Raw exports keep
their own headers; star tables are read with their declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollstar.schema import STAR_TABLES

EXPORT_TABLES = ("survey_export", "survey_export_legacy")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_star(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four star tables of a folder, keyed by table name.

    The folder may also be the root of a snapshot store: then they are those of its newest load.
    """
    from pollstar.sources.store import SnapshotStore

    store = SnapshotStore(spark, base_dir)
    newest = store.latest()
    if newest is not None:
        return store.read(newest)
    return {name: read_table(spark, base_dir, name) for name in STAR_TABLES}


def read_exports(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current and the legacy export tables of a folder."""
    return (read_table(spark, base_dir, "survey_export"),
            read_table(spark, base_dir, "survey_export_legacy"))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path
