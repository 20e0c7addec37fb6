"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollstar.session import new_work_dir

#: Settings while a table is written: batches for Python stay small however long the texts are,
#: and the write's shuffle files are deleted as soon as it is done.
WRITING = {"spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
           "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


#: Parts in which tables of one row per hash are brought together, one after the other.
PARTS = 4


def in_parts(rows: DataFrame, key: str, step: Callable[[DataFrame], DataFrame], purpose: str) -> DataFrame:
    """Apply ``step`` to a quarter of all key values at a time and unite the results.

    For steps that treat every key value on its own.  Only one part's shuffle
    files exist at any time, so the disk space needed falls by as much.
    """
    return reduce(DataFrame.unionAll, [stored(step(rows.where(F.pmod(F.col(key), F.lit(PARTS)) == part)), purpose)
                                       for part in range(PARTS)])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on any one executor.
    """
    return _write(df, new_work_dir(df.sparkSession, purpose))


@contextmanager
def temporary(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``stored``, but only for the length of a ``with`` block; then its files are deleted.

    For large tables that a few steps need.  What is kept of them must be
    stored before the block ends.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    try:
        yield _write(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = {name: spark.conf.get(name, None) for name in WRITING}
    try:
        for name, value in WRITING.items():
            spark.conf.set(name, value)
        df.write.parquet(path, compression="zstd")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    _release_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)


def _release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps.

    Its cleaner does so once the driver has collected its garbage, which can
    otherwise take half an hour while the files fill the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
