"""Streaming quarantine, running counts, daily submissions and star ingest."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from pollstar.functions import clean_text
from pollstar.operators.latest import distinct_positions
from pollstar.operators.multivalue import mentions
from pollstar.operators.ranking import top_k_per_group
from pollstar.operators.records import classify, resolve_headers
from pollstar.plans.loads import load_batch
from pollstar.sources.store import SnapshotStore
from pollstar.sources.tables import read_table

_S = T.StringType()
CURRENT_SCHEMA = T.StructType(
    [T.StructField("source_file", _S), T.StructField("line_no", T.LongType()),
     T.StructField("exported_at", T.TimestampType()), T.StructField("submitted_at", T.TimestampType())]
    + [T.StructField(c, _S) for c in (
        "ResponseId", "Country", "Employment", "DevType", "ConvertedCompYearly", "CompTotal", "Currency",
        "YearsCode", "YearsCodePro", "LanguageHaveWorkedWith", "LanguageWantToWorkWith", "Age",
        "RemoteWork", "EdLevel", "MainBranch", "Comments")])
LEGACY_SCHEMA = T.StructType(
    [T.StructField("source_file", _S), T.StructField("line_no", T.LongType()),
     T.StructField("exported_at", T.TimestampType())]
    + [T.StructField(c, _S) for c in (
        "ResponseID", "Country", "Employment", "DevTypeName", "ConvertedComp", "YearsCodePro",
        "LanguageWorkedWith", "LanguageWantToWorkWith", "Age", "EdLevel", "MainBranch")])


def utc_date(col: str):
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def export_stream(spark: SparkSession, current_dir: str | None, legacy_dir: str | None,
                  files_per_trigger: int = 1) -> DataFrame:
    """Canonical records of the files landing in either folder, as one stream."""
    parts = []
    for path, schema, layout in ((current_dir, CURRENT_SCHEMA, "current"), (legacy_dir, LEGACY_SCHEMA, "legacy")):
        if not path:
            continue
        raw = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
               .option("latestFirst", "false").parquet(path))
        if "submitted_at" in raw.columns:
            r = resolve_headers(raw, layout, carry=("source_file", "line_no", "exported_at", "submitted_at"))
        else:
            r = resolve_headers(raw, layout).withColumn("submitted_at", F.lit(None).cast("timestamp"))
        parts.append(r)
    return reduce(lambda a, b: a.unionByName(b), parts)


#: Settings under which a stream with state starts.  State that grows with the data lies on disk, not in executors' memory.
_STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def _start(stream: DataFrame, sink, checkpoint: str, mode: str = "append", state: bool = False) -> StreamingQuery:
    """Start taking in what has landed.

    Every micro-batch opens and commits every partition of a stream's ``state``,
    however little it holds.  So there are as many as tasks can run at once, and no
    more than the session's shuffle partitions.
    """
    spark = stream.sparkSession
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = {**_STATE, "spark.sql.shuffle.partitions": str(partitions)} if state else {}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return (stream.writeStream.outputMode(mode).foreachBatch(sink)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _finish(*queries: StreamingQuery) -> None:
    """Wait for streams that run side by side; if one fails, the others stop too."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


class EpochOutput:
    """Per-batch outputs of a ``foreachBatch`` sink, published by a commit log.

    A batch's tables are written to a new folder and then one row naming that
    folder is appended to ``<root>/_commits``.  A batch replayed after a restart
    finds its commit and is skipped, so nothing is written twice and nothing
    is overwritten; folders of attempts that never committed are ignored.
    """

    SCHEMA = T.StructType([T.StructField("epoch", T.LongType(), False),
                           T.StructField("path", _S, False)])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> dict[int, str]:
        try:
            rows = self.spark.read.schema(self.SCHEMA).parquet(f"{self.root}/_commits").collect()
        except AnalysisException:
            return {}
        return {r["epoch"]: r["path"] for r in rows}

    def publish(self, epoch: int, tables: dict[str, DataFrame]) -> bool:
        """Write ``tables`` for ``epoch`` unless it is already committed."""
        if epoch in self.committed():
            return False
        path = f"{self.root}/e{epoch:010d}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{path}/{name}")
        (self.spark.createDataFrame([(epoch, path)], self.SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))
        return True

    def read(self, name: str, schema: T.StructType, epochs=None) -> DataFrame:
        """Union of ``name`` over the committed batches (all, or those in ``epochs``)."""
        paths = [p for e, p in sorted(self.committed().items()) if epochs is None or e in epochs]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{p}/{name}" for p in paths])

    def latest(self, name: str, schema: T.StructType) -> DataFrame:
        done = self.committed()
        return self.read(name, schema, {max(done)} if done else set())


# -- quarantine ------------------------------------------------------------------------------

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", _S), T.StructField("line_no", T.LongType()),
    T.StructField("reject_reason", _S), T.StructField("response_id_text", _S), T.StructField("country", _S)])


def streaming_quarantine(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Append rejected records, each position once, to ``out_dir``.

    De-duplication state holds rejected positions only.
    """
    rejected = (classify(records).where(~F.col("accepted"))
                .select("source_file", "line_no", "reject_reason", "response_id_text", "country")
                .dropDuplicates(["source_file", "line_no"]))

    out = EpochOutput(spark, out_dir)

    def sink(batch: DataFrame, epoch: int) -> None:
        out.publish(epoch, {"quarantine": batch})

    _finish(_start(rejected, sink, checkpoint, state=True))
    return out.read("quarantine", QUARANTINE_SCHEMA)


# -- running counts per country --------------------------------------------------------------

def streaming_country_counts(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Distinct accepted positions and respondents per country, kept current.

    Two stateful aggregations: positions de-duplicated then counted, and
    (country, respondent) pairs de-duplicated then counted.  Each trigger
    publishes the complete (small, per-country) tables.
    """
    accepted = (classify(records).where(F.col("accepted"))
                .select("source_file", "line_no", clean_text("country").alias("country"), "response_id"))
    per_records = (accepted.dropDuplicates(["source_file", "line_no"]).groupBy("country")
                   .agg(F.count(F.lit(1)).alias("records")))
    per_people = (accepted.dropDuplicates(["country", "response_id"]).groupBy("country")
                  .agg(F.count(F.lit(1)).alias("respondents")))
    outs, queries = [], []
    try:
        for name, agg in (("records", per_records), ("respondents", per_people)):
            out = EpochOutput(spark, f"{out_dir}/{name}")

            def sink(batch: DataFrame, epoch: int, out=out, name=name) -> None:
                out.publish(epoch, {name: batch})

            queries.append(_start(agg, sink, f"{checkpoint}/{name}", mode="complete", state=True))
            outs.append((out, name))
    finally:
        _finish(*queries)
    latest = [out.latest(name, T.StructType([T.StructField("country", _S), T.StructField(name, T.LongType())])) for out, name in outs]
    return latest[0].join(latest[1], "country").select("country", "records", "respondents")


# -- daily submissions with a lateness limit -------------------------------------------------

def streaming_daily_submissions(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint: str,
                                delay_days: int = 7) -> DataFrame:
    """Submissions per (UTC day, country), leaving out records past the watermark.

    Before each file the watermark is the greatest ``submitted_at`` of all
    earlier files minus ``delay_days``, whether they came in the same micro-batch
    or before.  A record with no submission time or one
    older than the watermark is late: it goes to the ``late`` side table and is
    not counted.
    """
    rows = records.select("source_file", "line_no", "exported_at", "submitted_at", clean_text("country").alias("country"))

    out = EpochOutput(spark, out_dir)
    marks_schema = T.StructType([T.StructField("max_submitted", T.TimestampType())])
    counts_schema = T.StructType([T.StructField("submit_date", T.DateType()), T.StructField("country", _S),
                                  T.StructField("responses", T.LongType())])

    def sink(batch: DataFrame, epoch: int) -> None:
        done = out.committed()
        if epoch in done:
            return
        prev = out.read("marks", marks_schema, {e for e in done if e < epoch}).agg(F.max("max_submitted")).first()[0]
        b = distinct_positions(batch).persist()
        # One row per file of the micro-batch, so the window's single task stays small.
        earlier = Window.orderBy("exported_at", "_file").rowsBetween(Window.unboundedPreceding, -1)
        files = (b.groupBy(F.col("source_file").alias("_file")).agg(F.min("exported_at").alias("exported_at"), F.max("submitted_at").alias("newest"))
                 .select("_file", F.greatest(F.lit(prev).cast("timestamp"), F.max("newest").over(earlier)).alias("_seen")))
        rows = b.join(F.broadcast(files), F.col("source_file").eqNullSafe(F.col("_file")))
        watermark = F.col("_seen") - F.make_dt_interval(days=F.lit(delay_days))
        late = F.col("submitted_at").isNull() | F.coalesce(F.col("submitted_at") < watermark, F.lit(False))
        counts = (rows.where(~late & F.col("country").isNotNull())
                  .groupBy(utc_date("submitted_at").alias("submit_date"), "country")
                  .agg(F.count(F.lit(1)).alias("responses")))
        out.publish(epoch, {"late": rows.where(late).select("source_file", "line_no", "submitted_at", "country"), "counts": counts,
                            "marks": b.agg(F.max("submitted_at").alias("max_submitted"))})
        b.unpersist()

    _finish(_start(rows, sink, checkpoint))
    counts = out.read("counts", counts_schema)
    return (counts.groupBy("submit_date", "country").agg(F.sum("responses").cast("bigint").alias("responses")))


# -- star ingest -----------------------------------------------------------------------------

TECH_COUNTS = "technology_counts"


def _mention_counts(facts: DataFrame, countries: DataFrame, sign: int) -> DataFrame:
    rows = facts.where(F.col("language_worked_with").isNotNull()).join(
        countries.select("country_id", "country"), "country_id")
    return (mentions(rows, "language_worked_with", ["country"])
            .groupBy("country", "technology").agg((F.count(F.lit(1)) * sign).alias("usage_count")))


def apply_stream_batch(spark: SparkSession, batch: DataFrame, store: SnapshotStore, batch_id: str, count_mentions: bool = False) -> None:
    """Load one micro-batch into the newest star of ``store``, by the rules of every load.

    With ``count_mentions`` the load also leaves the mention counts per
    (country, technology), updated by the difference between replaced and new
    facts.  After a load that left none they are counted afresh.
    """
    base = store.latest()

    def counted(new: DataFrame, replaced: DataFrame, path: str) -> None:
        stored = store.read(base)
        # Stored facts only refer to stored countries; new ones may need those that this load has just added.
        countries = read_table(spark, store.progress(batch_id, base["version"] + 1)["dimensions"], "country_dim")
        try:
            old = spark.read.parquet(f"{base['facts_path'] or base['path']}/{TECH_COUNTS}.parquet")
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            old = _mention_counts(stored["response_facts"], countries, 1)
        delta = _mention_counts(new, countries, 1).unionByName(_mention_counts(replaced, countries, -1))
        counts = (old.unionByName(delta).groupBy("country", "technology")
                  .agg(F.sum("usage_count").cast("bigint").alias("usage_count"))
                  .where(F.col("usage_count") > 0))
        counts.coalesce(1).write.mode("errorifexists").parquet(f"{path}/{TECH_COUNTS}.parquet")

    load_batch(spark, batch, store, batch_id, report=False, also=counted if count_mentions else None)


def top_from_counts(counts: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(counts, ["country"], "usage_count", "technology", k).select(
        "country", "technology", "usage_count", "technology_rank")


def streaming_ingest(spark: SparkSession, records: DataFrame, store: SnapshotStore, checkpoint: str,
                     answers_dir: str | None = None) -> SnapshotStore:
    """Keep the star current from the stream; optionally publish top technologies per batch."""
    answers = EpochOutput(spark, answers_dir) if answers_dir else None

    def sink(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        # The checkpoint names the stream, so two streams into one store never share batch ids.
        apply_stream_batch(spark, batch, store, f"stream:{checkpoint}:{epoch}", count_mentions=answers is not None)
        if answers is not None:
            latest = store.latest()["facts_path"]
            answers.publish(epoch, {"top": top_from_counts(spark.read.parquet(f"{latest}/{TECH_COUNTS}.parquet"))})

    _finish(_start(records, sink, checkpoint))
    return store


TOP_SCHEMA = T.StructType([T.StructField("country", _S), T.StructField("technology", _S),
                           T.StructField("usage_count", T.LongType()), T.StructField("technology_rank", T.LongType())])


def latest_answer(spark: SparkSession, answers_dir: str) -> DataFrame:
    """The top-technologies answer published after the newest committed batch."""
    return EpochOutput(spark, answers_dir).latest("top", TOP_SCHEMA).orderBy("country", "technology_rank")
