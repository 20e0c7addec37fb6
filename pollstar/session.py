"""Session helpers: a tuned builder and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "pollstar",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and its skew-join handling splits oversized join partitions; the
    session time zone is pinned to UTC because export timestamps are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               # Streaming de-duplication state grows with the data: keep it in RocksDB.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  Only
    a local session without one gets a fresh temporary folder, so a cluster
    never writes to a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="pollstar-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame) -> DataFrame:
    """``df`` kept for later steps, in memory or on disk, in as many partitions as its size calls for.

    Without the setting a table that was shuffled stays in all shuffle
    partitions, however small it is, and every step that reads it runs a task for each.
    """
    spark, name = df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "true")
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        spark.conf.set(name, before)
