"""The star as catalog tables, with types, limits and comments that SQL users see."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pollstar.schema import MAX_CHARS, STAR_SCHEMAS, TABLE_COMMENTS
from pollstar.session import new_work_dir
from pollstar.sources.store import SnapshotStore, start_anew

_LIMITED = "__CHAR_VARCHAR_TYPE_STRING"  # where Spark notes the declared type of a limited text column


def _declared(schema: T.StructType) -> T.StructType:
    """A table schema with text limits, which Spark enforces on every write to the catalog table.

    Tables of files don't keep which columns are required, so that is noted beside the comment.
    """
    return T.StructType([T.StructField(f.name, T.VarcharType(MAX_CHARS[f.name]) if f.name in MAX_CHARS else f.dataType,
                                       f.nullable, {**f.metadata, "required": not f.nullable}) for f in schema])


def publish_star(spark: SparkSession, star: dict[str, DataFrame], database: str, folder: str) -> None:
    """Write star tables into a new database, with their data under ``folder``."""
    spark.sql(f"CREATE DATABASE {database}")
    for name, rows in star.items():
        rows.write.option("path", f"{folder}/{name}-{uuid.uuid4().hex[:12]}").saveAsTable(f"{database}.{name}")


def reset_star(spark: SparkSession, store: SnapshotStore, database: str) -> None:
    """Start the star of a store anew: drop its tables in a database and create them empty.

    The next load into the store begins with these tables, so it numbers labels from 1.
    Older snapshots and files of dropped tables stay where they are.
    A table whose files the catalog would delete with it stops the reset before anything is dropped.
    """
    names = {name: f"{database}.{name}" for name in STAR_SCHEMAS}
    present = [full for full in names.values() if spark.catalog.tableExists(full)]
    managed = [full for full in present if spark.catalog.getTable(full).tableType == "MANAGED"]
    if managed:
        raise ValueError(f"dropping {', '.join(managed)} would delete data: move it to a table with a location of its own first")
    path = start_anew(store)
    for full in present:
        spark.sql(f"DROP TABLE {full}")
    for name, full in names.items():
        spark.catalog.createTable(full, f"{path}/{name}.parquet", "parquet", _declared(STAR_SCHEMAS[name]), description=TABLE_COMMENTS[name])


def described_star(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the star's catalog tables: type, limits, comments and the table's row count."""
    rows = []
    for name in STAR_SCHEMAS:
        full = f"{database}.{name}"
        table, n = spark.catalog.getTable(full), spark.table(full).count()
        for position, field in enumerate(spark.table(full).schema, start=1):
            limit = field.metadata.get(_LIMITED, "")
            rows.append((name, position, field.name, field.dataType.simpleString(), field.metadata["required"],
                         int(limit[len("varchar("):-1]) if limit else None, field.metadata.get("comment"), table.description, n))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, required boolean, "
                                       "max_length int, column_comment string, table_comment string, row_count bigint")


def run_star_schema_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the stored star in a database of its own, reset it and describe the tables."""
    database, folder = f"star_{uuid.uuid4().hex[:12]}", new_work_dir(spark, "catalog")
    store = SnapshotStore(spark, f"{folder}/store")
    store.seed(base_dir)
    publish_star(spark, store.tables(), database, folder)
    reset_star(spark, store, database)
    return described_star(spark, database)
