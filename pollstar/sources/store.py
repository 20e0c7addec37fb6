"""Versioned snapshots of the star with an append-only commit log.

A load never overwrites the tables it reads.  It writes the next snapshot to
a new folder and then appends one row to the commit log; readers always take
the newest committed snapshot, so they see the old star or the new one, never
a mix.  A load that is stopped before its commit leaves only an unpublished
folder; the next attempt of the same batch writes a new one.  The log is a
Parquet dataset written through Spark, so the store works on any file system
Spark can write to.

Facts lie in buckets by a hash of the respondent.  A load writes only the
buckets that it touches and lists every bucket's current folder, so its cost
follows the batch and not the star.  Versions that are written together share
their folders, in which every row says in which versions it holds.  Each fact keeps the place of its record
in the export files; with that a later load can tell whether it is newer.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pollstar.schema import FACT_COLUMNS, RESPONSE_FACTS, STAR_SCHEMAS
from pollstar.sources.tables import read_star, read_table

DIM_TABLES = ("country_dim", "employment_dim", "dev_type_dim")

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType(), False),
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    # Folder of the fact table when it was written apart from the dimensions.
    T.StructField("facts_path", T.StringType(), True),
    # Number of buckets that the facts are in; null for one plain table.
    T.StructField("buckets", T.IntegerType(), True),
    # Per dimension, the highest id in use before this load.
    T.StructField("ids_before", T.MapType(T.StringType(), T.IntegerType()), True),
    # Folder of every file's own last records, kept so that a file can be taken back.
    T.StructField("versions_path", T.StringType(), True),
    # Export file that this commit took back out of the star.
    T.StructField("withdrawn", T.StringType(), True),
])

#: Facts with the place of the record that they come from; null for facts of unknown origin.
PLACED_FACTS = T.StructType([T.StructField(f.name, f.dataType) for f in RESPONSE_FACTS] + [
    T.StructField("exported_at", T.TimestampType()), T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType())])

#: Versions in which a row holds, for folders that several versions share: from the first, to before the second.
#: Null stands for no bound.
VALIDITY = T.StructType([T.StructField("valid_from", T.IntegerType()), T.StructField("valid_until", T.IntegerType())])

FOLDERS = T.StructType([T.StructField("bucket", T.IntegerType(), False), T.StructField("folder", T.StringType(), False)])

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("file", T.StringType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("modified", T.TimestampType(), False),
    T.StructField("digest", T.StringType(), False),
])

PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("version", T.IntegerType(), False),
    T.StructField("step", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
])


def bucket_of(buckets: int, key: str = "response_id"):
    """The bucket of a respondent."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _valid_in(rows: DataFrame, version: int) -> DataFrame:
    """The rows that hold in ``version``, without their bounds."""
    if "valid_from" in rows.columns:
        rows = rows.where(F.col("valid_from").isNull() | (F.col("valid_from") <= version))
    if "valid_until" in rows.columns:
        rows = rows.where(F.col("valid_until").isNull() | (F.col("valid_until") > version))
    return rows.drop(*VALIDITY.names)


class SnapshotStore:
    """Star snapshots under ``root``: ``v000001/<table>.parquet`` and ``_commits``.

    ``buckets`` is the number of buckets that a store's first load puts facts
    in; later loads keep it.  Choose it so that a bucket stays below a few GB.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list:
        """Committed versions, oldest first (one small row per load)."""
        try:
            df = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
            return sorted(df.collect(), key=lambda r: r["version"])
        except AnalysisException:
            return []

    def loads(self) -> list:
        """Commits since the star was last started anew or taken over from elsewhere, that one included."""
        commits = self.commits()
        start = max((i for i, c in enumerate(commits) if not any((c["ids_before"] or {}).values())), default=0)
        return commits[start:]

    def latest(self):
        c = self.commits()
        return c[-1] if c else None

    def find(self, batch_id: str):
        return next((r for r in self.commits() if r["batch_id"] == batch_id), None)

    def snapshot_path(self, version: int) -> str:
        """A new folder for one attempt at writing ``version``.

        Every attempt writes to its own folder, so nothing is ever overwritten;
        the commit log names the folder that was published.
        """
        return f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"

    def next_version(self) -> int:
        last = self.latest()
        return 0 if last is None else last["version"] + 1

    def commit(self, version: int, batch_id: str, path: str, facts_path: str | None = None, buckets: int | None = None,
               ids_before: dict[str, int] | None = None, versions_path: str | None = None, withdrawn: str | None = None) -> None:
        """Publish ``path`` (and ``facts_path``) as ``version``: one appended row in the log."""
        self.commit_all([dict(version=version, batch_id=batch_id, path=path, facts_path=facts_path, buckets=buckets, ids_before=ids_before,
                              versions_path=versions_path, withdrawn=withdrawn)])

    def commit_all(self, versions: list[dict]) -> None:
        """Publish several versions at once: readers see all of them or none."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [tuple({**v, "committed_at": now}.get(name) for name in COMMIT_SCHEMA.names) for v in versions]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    # -- progress of a load that has not committed yet --------------------------------------

    def progress(self, batch_id: str, version: int) -> dict[str, str]:
        """Steps of ``batch_id`` finished for ``version``: step name -> folder."""
        try:
            rows = (self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self.root}/_progress")
                    .where((F.col("batch_id") == batch_id) & (F.col("version") == version)).collect())
        except AnalysisException:
            return {}
        return {r["step"]: r["path"] for r in rows}

    def record_progress(self, batch_id: str, version: int, step: str, path: str) -> None:
        """Durably note that ``step`` of ``batch_id`` is complete in ``path``."""
        (self.spark.createDataFrame([(batch_id, version, step, path)], PROGRESS_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_progress"))

    def attempt_path(self, kind: str, version: int) -> str:
        """A new folder for one attempt at one step of ``version``."""
        return f"{self.root}/{kind}{version:06d}-{uuid.uuid4().hex[:12]}"

    def seed(self, base_dir: str, batch_id: str = "seed") -> None:
        """Register existing star tables (not copied) as version 0 of an empty store."""
        if not self.commits():
            self.commit(0, batch_id, base_dir)

    # -- facts in buckets -------------------------------------------------------------------

    def _folders(self, commit) -> dict[int, str]:
        """The current folder of every bucket that has facts."""
        listed = self.spark.read.schema(FOLDERS).parquet(f"{commit['facts_path']}/_buckets.parquet")
        return {r["bucket"]: r["folder"] for r in listed.collect()}

    def facts(self, commit, buckets: set[int] | None = None) -> DataFrame:
        """The facts of a commit (or of some of its buckets) with the place of their record."""
        if commit["buckets"] is None:
            plain = read_table(self.spark, commit["facts_path"] or commit["path"], "response_facts")
            return plain.select(*[F.col(f.name).cast(f.dataType) if f.name in plain.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in PLACED_FACTS])
        folders = [f for b, f in self._folders(commit).items() if buckets is None or b in buckets]
        if not folders:
            return self.spark.createDataFrame([], PLACED_FACTS)
        rows = self.spark.read.schema(T.StructType(PLACED_FACTS.fields + VALIDITY.fields)).parquet(*folders)
        # Facts that no commit names yet were written for one version.
        return _valid_in(rows, commit["version"]) if "version" in commit else rows.drop(*VALIDITY.names)

    def write_bucketed(self, facts: DataFrame, path: str, buckets: int) -> str:
        """Write placed facts with a folder per bucket; large buckets are written by several tasks."""
        bounds = [c for c in VALIDITY.names if c in facts.columns]
        (facts.select(*PLACED_FACTS.names, *bounds, bucket_of(buckets).alias("bucket")).hint("rebalance", "bucket")
         .write.partitionBy("bucket").mode("errorifexists").parquet(path))
        return path

    def write_facts(self, facts: DataFrame, path: str, buckets: int, base=None, touched: set[int] | None = None) -> None:
        """Write the facts of the ``touched`` buckets under ``path``; the others stay where ``base`` has them."""
        data = self.write_bucketed(facts, f"{path}/response_facts.parquet", buckets)
        written = self.spark.read.schema(FOLDERS[:1]).parquet(data).distinct().collect()
        folders = {} if base is None or touched is None else {b: f for b, f in self._folders(base).items() if b not in touched}
        folders |= {r["bucket"]: f"{data}/bucket={r['bucket']}" for r in written}
        (self.spark.createDataFrame(sorted(folders.items()), FOLDERS).coalesce(1)
         .write.mode("errorifexists").parquet(f"{path}/_buckets.parquet"))

    def versions_in(self, path: str, buckets: set[int] | None = None) -> DataFrame:
        """A load's last record of every respondent in each of its files, as placed facts."""
        rows = self.spark.read.schema(T.StructType(PLACED_FACTS.fields + [FOLDERS["bucket"]])).parquet(path)
        return (rows if buckets is None else rows.where(F.col("bucket").isin(sorted(buckets)))).select(*PLACED_FACTS.names)

    # -- files loaded so far ----------------------------------------------------------------

    def loaded_files(self) -> DataFrame:
        """Files in the present star: those of loads that committed, since the star was last started anew."""
        try:
            noted = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/_files")
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        committed = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path).where(F.col("version") >= self.loads()[0]["version"])
        return noted.join(committed.select("batch_id"), "batch_id", "left_semi")

    def note_files(self, files: DataFrame, batch_id: str) -> None:
        """Note the files (file, length, modified, digest) that a load is about to commit."""
        (files.select(F.lit(batch_id).alias("batch_id"), "file", "length", "modified", "digest").coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_files"))

    # -- whole stars ------------------------------------------------------------------------

    def read(self, commit) -> dict[str, DataFrame]:
        """The star tables of one commit row (as returned by ``commits()``)."""
        if commit["buckets"] is None:
            facts = read_table(self.spark, commit["facts_path"] or commit["path"], "response_facts")
        else:
            facts = self.facts(commit).select(*FACT_COLUMNS)
        return {**{t: _valid_in(read_table(self.spark, commit["path"], t), commit["version"]) for t in DIM_TABLES}, "response_facts": facts}

    def tables(self, version: int | None = None) -> dict[str, DataFrame]:
        """The star tables of ``version`` (default: newest committed)."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        row = commits[-1] if version is None else next(r for r in commits if r["version"] == version)
        return self.read(row)


def create_star_schema(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Write the four star tables empty, with their declared types and column comments."""
    for name, schema in STAR_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(f"{path}/{name}.parquet")
    return read_star(spark, path)


def start_anew(store: SnapshotStore) -> str:
    """Commit an empty star, whatever the store held, and return its folder.  Older snapshots can still be read."""
    version = store.next_version()
    path = store.snapshot_path(version)
    create_star_schema(store.spark, path)
    store.commit(version, "empty" if version == 0 else f"empty:{version}", path)
    return path


def empty_store(spark: SparkSession, root: str) -> SnapshotStore:
    """A store for incremental loads; if it is new, its version 0 is an empty star."""
    store = SnapshotStore(spark, root)
    if not store.commits():
        start_anew(store)
    return store
