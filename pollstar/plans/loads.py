"""Loading raw exports into the star: first loads, incremental upserts,
restartable loads and file-by-file loads.

Every load follows the same steps:

1. map, clean, parse and classify the raw records (one projection);
2. check the star's column limits on the batch and stop before any write if a
   record breaks one;
3. build or merge the three dimensions and write them into the new snapshot;
4. keep each respondent's last accepted record (file order) with its dimension
   ids, and put it in place of the stored fact unless that one is newer;
5. write the buckets of facts that changed and publish all with one commit.

Surrogate keys are a pure function of the stored star and the batch, so a
repeated or resumed load assigns the same ids, and a batch that was already
committed is not applied again.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pollstar.operators.dimensions import (as_table, build_dimension, lookup_ids, max_ids,
                                           merge_dimension, number_labels)
from pollstar.operators.latest import latest_per_key
from pollstar.operators.quality import raw_violations
from pollstar.operators.records import survey_records, typed_records
from pollstar.schema import DIMENSIONS, FACT_COLUMNS, FILE_ORDER, STAR_SCHEMAS, TEXT_ATTRIBUTES
from pollstar.session import kept, new_work_dir
from pollstar.sources import read_exports, read_star, read_table
from pollstar.sources.csv import EmptyInput
from pollstar.sources.csv_records import file_digests, listed_files, read_survey_files, staged_records, survey_fields
from pollstar.sources.store import PLACED_FACTS, SnapshotStore, bucket_of


log = logging.getLogger(__name__)


class LoadRejected(RuntimeError):
    """The batch breaks a column limit of the star; nothing was written."""


class LoadInterrupted(RuntimeError):
    """Raised on purpose by ``stop_after`` to stop a load between steps."""


def batch_records(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Typed, classified records of both export layouts."""
    return typed_records(survey_records(current, legacy))


def check_limits(typed: DataFrame, sample: int = 5) -> None:
    """Raise ``LoadRejected`` when any record breaks a limit of the star; it names the first ones.

    Sorting has all tasks look at the batch at once.  A bare limit would start
    with one task, then a few, and only then the rest.
    """
    bad = raw_violations(typed).orderBy("source_file", "line_no", "rule").limit(sample).collect()
    if bad:
        shown = ", ".join(f"{r['source_file']}:{r['line_no']} {r['rule']}" for r in bad)
        raise LoadRejected(f"batch breaks star limits ({shown} ...); nothing was written")


def incoming_facts(typed: DataFrame, dims: dict[str, DataFrame], per: str | None = None) -> DataFrame:
    """Last accepted record per respondent as a fact row with dimension ids and the record's place.

    With ``per`` it is the last record for each value of that column, such as the export file.
    """
    payload = ["country", "employment", "developer_type", "salary", "years", *TEXT_ATTRIBUTES]
    key = ["response_id", per] if per else "response_id"
    last = latest_per_key(typed.where(F.col("accepted")), key, payload, count_name=None)
    with_ids = lookup_ids(last, dims)
    return with_ids.select(
        F.col("response_id").cast("bigint"), "country_id", "employment_id", "dev_type_id",
        F.col("salary").cast("decimal(15,2)").alias("converted_comp_yearly"),
        F.col("years").cast("decimal(10,2)").alias("years_of_experience"), *TEXT_ATTRIBUTES,
        *dict.fromkeys([*FILE_ORDER, *([per] if per else [])]))


def not_outdated(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming facts whose record is not older, in file order, than the one behind the stored fact."""
    places = stored.where(F.col("source_file").isNotNull()).select("response_id", F.struct(*FILE_ORDER).alias("_stored"))
    return (incoming.join(places, "response_id", "left")
            .where(F.col("_stored").isNull() | (F.struct(*FILE_ORDER) >= F.col("_stored"))).drop("_stored"))


def upsert(stored: DataFrame, incoming: DataFrame, key: str = "response_id") -> DataFrame:
    """Stored rows of keys not incoming, unchanged, plus every incoming row.

    Incoming rows replace all stored rows of their key, whole.  Applying the
    same incoming rows to the result again returns the same rows.
    """
    return stored.join(incoming.select(key), key, "left_anti").unionByName(incoming)


def _typed_star(df: DataFrame, table: str, *more: str) -> DataFrame:
    schema = STAR_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *more)


def _write_dims(spark: SparkSession, dims: dict[str, DataFrame], path: str, *more: str) -> dict[str, DataFrame]:
    """Write the three dimensions, with the columns ``more``, as three concurrent Spark jobs (they are independent)."""
    def write(name: str) -> None:
        table = DIMENSIONS[name][1]
        # Dimensions are small: one file each keeps later broadcasts cheap.
        _typed_star(as_table(dims[name], name, *more), table, *more).coalesce(1).write.mode("errorifexists").parquet(
            f"{path}/{table}.parquet")

    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        list(pool.map(write, dims))
    return {name: read_table(spark, path, DIMENSIONS[name][1]) for name in dims}


def _write_report(spark: SparkSession, typed: DataFrame, labels: dict[str, DataFrame], path: str,
                  star: dict[str, DataFrame] | None = None) -> None:
    """Store the load's audit counts and size checks next to the snapshot.

    The distinct label counts come from the batch's (kept) label sets, so the
    audit adds one counting pass and one distinct-respondent shuffle.
    """
    from pollstar.operators.aggregates import one_row
    from pollstar.plans.reports import load_verification
    from pollstar.operators.records import BAD_ID, MISSING_ID_OR_COUNTRY
    counts = typed.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("skipped"),
        F.count_if(F.col("reject_reason") == MISSING_ID_OR_COUNTRY).alias("skipped_missing"),
        F.count_if(F.col("reject_reason") == BAD_ID).alias("skipped_bad_id"))
    respondents = (typed.where(F.col("accepted")).select("response_id").distinct()
                   .agg(F.count(F.lit(1)).alias("respondents")))
    per_dim = labels["_all"].groupBy("dimension").agg(F.count(F.lit(1)).alias("n"))
    names = {"country": "countries", "employment": "employment_types", "developer_type": "developer_types"}
    label_counts_row = per_dim.agg(*[F.max(F.when(F.col("dimension") == d, F.col("n"))).alias(o)
                                     for d, o in names.items()])
    row = one_row([counts, respondents, label_counts_row])
    audit = row.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in row.columns])
    audit.coalesce(1).write.mode("errorifexists").parquet(f"{path}/_load_audit.parquet")
    verification = load_verification(star if star is not None else read_star(spark, path))
    verification.coalesce(1).write.mode("errorifexists").parquet(f"{path}/_load_verification.parquet")
    log.info("load report written to %s (_load_audit, _load_verification)", path)


def load_report(spark: SparkSession, snapshot) -> tuple[DataFrame, DataFrame]:
    """The audit counts and the size checks a load stored with its snapshot.

    ``snapshot_path`` is the folder of the load's fact table (``facts_path`` of
    its commit, or ``path`` when the commit has none); a commit row is accepted too.
    """
    if not isinstance(snapshot, str):
        snapshot = snapshot["facts_path"] or snapshot["path"]
    snapshot_path = snapshot
    return (spark.read.parquet(f"{snapshot_path}/_load_audit.parquet"),
            spark.read.parquet(f"{snapshot_path}/_load_verification.parquet"))


def _labels(typed: DataFrame, *first: str) -> dict[str, DataFrame]:
    """Per dimension, ``(label, records)`` of the batch, from one pass over it, and the smallest value of the columns ``first``.

    The three label sets are aggregated together (map-side) and kept in
    memory; they are small, and each dimension then reads them instead of
    scanning the batch again.  ``release_labels`` frees them.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(spec[0]).alias("label"))
                                for name, spec in DIMENSIONS.items()]))
    counts = kept(typed.select(pairs.alias("p"), *first).select("p.*", *first).where(F.col("label").isNotNull())
              .groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("records"), *[F.min(c).alias(c) for c in first]))
    out = {name: counts.where(F.col("dimension") == name).select("label", "records", *first) for name in DIMENSIONS}
    out["_all"] = counts
    return out


def release_labels(labels: dict[str, DataFrame]) -> None:
    labels["_all"].unpersist()


def _dims_of(labels: dict[str, DataFrame]):
    return ((name, df) for name, df in labels.items() if name != "_all")


def _maybe_stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise LoadInterrupted(f"stopped after {step}")


def batch_identity(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def ids_in_use(store: SnapshotStore, base) -> dict[str, int]:
    """Per dimension the highest id that the star of a commit has used, 0 for none.

    Facts taken over from elsewhere may refer to ids that no member has; such
    an id must not come to mean a new label.  Loads note what they found, so only
    a first load onto such facts has to look at them.
    """
    if base is None:
        return dict.fromkeys(DIMENSIONS, 0)
    star = store.read(base)
    ids = {name: (star[table], id_col) for name, (_, table, id_col, _) in DIMENSIONS.items()}
    if base["ids_before"] is None:
        ids |= {f"facts {name}": (star["response_facts"], spec[2]) for name, spec in DIMENSIONS.items()}
    found = max_ids(ids)
    before = base["ids_before"] or {name: found[f"facts {name}"] for name in DIMENSIONS}
    return {name: max(found[name], before[name]) for name in DIMENSIONS}


#: Called with a load's new facts, the stored ones that they replace and the folder of the load.
Hook = Callable[[DataFrame, DataFrame, str], None]


def load_batch(spark: SparkSession, records: DataFrame, store: SnapshotStore, batch_id: str, stop_after: str | None = None,
               report: bool = True, anew: bool = False, keep_versions: bool = True, also: Hook | None = None) -> dict[str, DataFrame]:
    """Load survey records (canonical fields with their place) into the newest star of ``store``.

    Stored dimension ids never change; unseen labels get ids after the highest
    in use, in code-point order.  A stored fact gives way to a record that is not older in file
    order, so batches can arrive in any order.  A batch id that is already
    committed is not applied again.  Each finished step (the
    merged dimensions, then the facts) is recorded durably; a restart of the
    same batch reuses recorded steps and does only the rest.

    With ``anew`` the star starts empty.  ``keep_versions`` keeps every file's
    own last records too, so that ``withdraw_file`` can take the file back.
    """
    commits = store.commits()
    done = next((c for c in commits if c["batch_id"] == batch_id), None)
    if done is not None:
        return store.read(done)
    if not commits and not anew:
        raise FileNotFoundError("the store has no committed star to load into")
    base = None if anew else commits[-1]
    version = commits[-1]["version"] + 1 if commits else 0
    buckets = base["buckets"] if base is not None and base["buckets"] else store.buckets
    steps = store.progress(batch_id, version)
    before = ids_in_use(store, base)
    # The parsed batch feeds the limit check, the labels and the facts; it is
    # kept (spilling to disk if needed) so the raw files are parsed once.
    typed = kept(typed_records(records))
    labels = None
    try:
        if "dimensions" in steps:
            dims_path = steps["dimensions"]
            dims = {n: read_table(spark, dims_path, DIMENSIONS[n][1]) for n in DIMENSIONS}
        else:
            check_limits(typed)
            dims_path = store.attempt_path("v", version)
            labels = _labels(typed)
            stored = None if base is None else store.read(base)
            dims = _write_dims(spark, {
                name: build_dimension(found) if stored is None else merge_dimension(
                    stored[DIMENSIONS[name][1]], found.select("label"), *DIMENSIONS[name][2:], offset=before[name])
                for name, found in _dims_of(labels)}, dims_path)
            store.record_progress(batch_id, version, "dimensions", dims_path)
        _maybe_stop(stop_after, "dimensions")
        facts_path = steps.get("facts") or store.attempt_path("f", version)
        versions_path = f"{facts_path}/versions.parquet" if keep_versions else None
        if "facts" not in steps:
            incoming = incoming_facts(typed, dims, per="source_file" if keep_versions else None)
            if keep_versions:
                store.write_bucketed(incoming, versions_path, buckets)
                incoming = latest_per_key(store.versions_in(versions_path), "response_id", PLACED_FACTS.names, count_name=None)
            _replace_facts(store, base, incoming, facts_path, buckets, also)
            if report:
                labels = labels or _labels(typed)
                star = {DIMENSIONS[n][1]: dims[n] for n in DIMENSIONS}
                star["response_facts"] = store.facts({"facts_path": facts_path, "buckets": buckets})
                _write_report(spark, typed, labels, facts_path, star)
            store.record_progress(batch_id, version, "facts", facts_path)
    finally:
        if labels is not None:
            release_labels(labels)
        typed.unpersist()
    _maybe_stop(stop_after, "facts")
    store.commit(version, batch_id, dims_path, facts_path, buckets, before, versions_path)
    return store.read(store.find(batch_id))


def _touched(base, incoming: DataFrame, buckets: int) -> set[int] | None:
    """Buckets that incoming facts fall into; None for all, as a plain table is divided into buckets as a whole."""
    if base["buckets"] is None:
        return None
    return {r["b"] for r in incoming.select(bucket_of(buckets).alias("b")).distinct().collect()}


def _replace_facts(store: SnapshotStore, base, incoming: DataFrame, path: str, buckets: int, also: Hook | None) -> None:
    """Write the buckets that incoming facts fall into, with these in place of older ones."""
    if base is None:
        store.write_facts(incoming, path, buckets)
        return
    incoming = kept(incoming)
    touched = _touched(base, incoming, buckets)
    stored = store.facts(base, touched)
    newer = not_outdated(incoming, stored)
    store.write_facts(upsert(stored, newer), path, buckets, base if touched is not None else None, touched)
    if also is not None:
        also(newer, stored.join(newer.select("response_id"), "response_id", "left_semi"), path)
    incoming.unpersist()


def first_load(spark: SparkSession, current: DataFrame, legacy: DataFrame, store: SnapshotStore,
               batch_id: str = "first-load", stop_after: str | None = None, keep_versions: bool = True) -> dict[str, DataFrame]:
    """Build a new star from scratch: dimensions numbered 1..N, one fact per respondent."""
    return load_batch(spark, survey_records(current, legacy), store, batch_id, stop_after, anew=True, keep_versions=keep_versions)


def incremental_load(spark: SparkSession, current: DataFrame, legacy: DataFrame, store: SnapshotStore, batch_id: str,
                     stop_after: str | None = None, report: bool = True, keep_versions: bool = True) -> dict[str, DataFrame]:
    """Upsert one batch of both export layouts into the newest committed star of ``store`` (see ``load_batch``)."""
    return load_batch(spark, survey_records(current, legacy), store, batch_id, stop_after, report, keep_versions=keep_versions)


def withdraw_file(spark: SparkSession, store: SnapshotStore, source_file: str) -> dict[str, DataFrame]:
    """Take an export file back out of the star, as if it had never been loaded.

    Respondents whose fact came from the file return to their last record
    in any other file, or to the facts that were there before any file; those
    known only from the file leave the star.  Dimensions stay as they are.
    Withdrawing a file again changes nothing; loading it again brings it back.
    """
    commits = store.loads()
    base = commits[-1]
    # Loads up to the last one that kept no versions are the ground that can't be taken apart.
    ground = max((i for i, c in enumerate(commits) if c["versions_path"] is None and c["withdrawn"] is None), default=None)
    loads = commits if ground is None else commits[ground + 1:]
    withdrawn = {c["withdrawn"]: c["version"] for c in loads if c["withdrawn"] is not None}
    since = withdrawn.get(source_file, -1)
    own = F.col("source_file") == source_file
    if not any(store.versions_in(c["versions_path"]).where(own).take(1) for c in loads if c["versions_path"] and c["version"] > since):
        if source_file not in withdrawn:
            raise ValueError(f"no load since {commits[ground]['batch_id'] if ground is not None else 'the start'} holds the file {source_file}")
        return store.read(base)
    withdrawn[source_file] = base["version"]

    facts = store.facts(base)
    gone = kept(facts.where(own).select("response_id"))
    buckets = base["buckets"]
    touched = {r["b"] for r in gone.select(bucket_of(buckets).alias("b")).distinct().collect()}
    earlier = []
    for c in loads:
        if c["versions_path"]:
            dead = [name for name, version in withdrawn.items() if version >= c["version"]]
            rows = store.versions_in(c["versions_path"], touched).where(~F.col("source_file").isin(dead))
            earlier.append(rows.withColumn("_load", F.lit(c["version"])))
    if ground is not None:
        earlier.append(store.facts(commits[ground], touched).withColumn("_load", F.lit(-1)))
    # Facts of unknown origin have no place and come last; all rows that a respondent had there return.
    order = [F.col(c).desc_nulls_last() for c in (*FILE_ORDER, "_load")]
    restored = (reduce(DataFrame.unionByName, earlier).join(gone, "response_id", "left_semi")
                .withColumn("_n", F.rank().over(Window.partitionBy("response_id").orderBy(*order)))
                .where(F.col("_n") == 1).drop("_n", "_load"))
    version, path = base["version"] + 1, store.attempt_path("f", base["version"] + 1)
    others = store.facts(base, touched).where(F.col("source_file").isNull() | ~own)
    store.write_facts(others.unionByName(restored), path, buckets, base, touched)
    gone.unpersist()
    store.commit(version, f"withdraw:{source_file}:{version}", base["path"], path, buckets, ids_in_use(store, base), withdrawn=source_file)
    return store.read(store.latest())


def label_history(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """dimension, label and first_batch: the load that added each label, null for labels from before the first load.

    Every load notes the highest ids before it, and new labels get higher ones.
    So a label came with the last load that began below its id.
    """
    began = [(name, c["version"], c["batch_id"], c["ids_before"][name]) for c in store.loads() if c["ids_before"] for name in DIMENSIONS]
    loads = spark.createDataFrame(began, "dimension string, version int, first_batch string, before int")
    # Of loads that began at the same id only the last can have added labels.
    loads = loads.groupBy("dimension", "before").agg(F.max_by("first_batch", "version").alias("first_batch"))
    upto = F.lead("before").over(Window.partitionBy("dimension").orderBy("before"))
    loads = loads.withColumn("upto", F.coalesce(upto, F.lit(2**31 - 1)))
    members = dimension_members(store.tables())
    added = (members["dimension"] == loads["dimension"]) & (members["id"] > loads["before"]) & (members["id"] <= loads["upto"])
    return members.join(loads, added, "left").select(members["dimension"], "label", "first_batch")


def export_files(current: DataFrame, legacy: DataFrame) -> list[tuple[str, str]]:
    """``(layout, source_file)`` of every export file in file order (few rows)."""
    files = (current.select(F.lit("current").alias("layout"), "source_file", "exported_at")
             .unionByName(legacy.select(F.lit("legacy").alias("layout"), "source_file", "exported_at"))
             .groupBy("layout", "source_file").agg(F.min("exported_at").alias("exported_at"))
             .orderBy("exported_at", "source_file"))
    return [(r["layout"], r["source_file"]) for r in files.collect()]


def sequential_loads(spark: SparkSession, current: DataFrame, legacy: DataFrame, store: SnapshotStore, groups: int = 4) -> dict[str, DataFrame]:
    """Load each export file as its own incremental batch, in file order.

    Every file gives a version of the star, the same as if it were loaded alone.
    Files are taken in a few groups, so the work follows the records and not the
    number of files.  Each file's batch id is its name, so a restart skips the
    files already committed and resumes at the first unloaded one.
    """
    tables = store.tables()
    done = {c["batch_id"] for c in store.commits()}
    files = [f for f in export_files(current, legacy) if _file_batch(*f) not in done]
    size = -(-len(files) // groups)
    records = survey_records(current, legacy)
    for start in range(0, len(files), max(1, size)):
        _load_files(spark, records, store, files[start:start + size])
        tables = store.tables()
    return tables


def _file_batch(layout: str, name: str) -> str:
    return f"file:{layout}:{name}"


def _load_files(spark: SparkSession, records: DataFrame, store: SnapshotStore, files: list[tuple[str, str]]) -> None:
    """Load files one after the other, as a version each, with all of them read and written together.

    If a record breaks a limit of the star, the files before its own are loaded and ``LoadRejected`` is raised.
    """
    base = store.latest()
    first, buckets, before = base["version"] + 1, base["buckets"] or store.buckets, ids_in_use(store, base)
    numbers = spark.createDataFrame([(*f, first + i) for i, f in enumerate(files)], "layout string, source_file string, valid_from int")
    typed = kept(typed_records(records.join(F.broadcast(numbers), ["layout", "source_file"])))
    try:
        check_limits(typed)
    except LoadRejected:
        typed.unpersist()
        if len(files) == 1:
            raise
        half = len(files) // 2
        _load_files(spark, records, store, files[:half])
        _load_files(spark, records, store, files[half:])
        return
    dims_path, facts_path = store.attempt_path("v", first), store.attempt_path("f", first)
    dims, began = _write_members(spark, typed, store.read(base), before, dims_path)
    incoming = kept(incoming_facts(typed, dims, per="valid_from"))
    # Every file's own last records, kept so that it can be taken back.
    versions = f"{facts_path}/versions.parquet"
    (incoming.withColumn("bucket", bucket_of(buckets)).withColumnRenamed("valid_from", "version").hint("rebalance", "version")
     .write.partitionBy("version").mode("errorifexists").parquet(versions))
    filled = {r["valid_from"] for r in incoming.select("valid_from").distinct().collect()}
    none = store.write_bucketed(incoming.limit(0), f"{facts_path}/no_versions.parquet", buckets)
    touched = _touched(base, incoming, buckets)
    stored = store.facts(base, touched).withColumn("valid_from", F.lit(base["version"]))
    store.write_facts(_successive(stored.unionByName(incoming)), facts_path, buckets, base if touched is not None else None, touched)
    incoming.unpersist()
    typed.unpersist()
    store.commit_all([dict(version=v, batch_id=_file_batch(*f), path=dims_path, facts_path=facts_path, buckets=buckets, ids_before=began(v),
                           versions_path=f"{versions}/version={v}" if v in filled else none) for v, f in enumerate(files, start=first)])


def _write_members(spark: SparkSession, typed: DataFrame, stored: dict[str, DataFrame], before: dict[str, int],
                   path: str) -> tuple[dict[str, DataFrame], Callable[[int], dict[str, int]]]:
    """Write the dimensions with the version that brought each new label; also tells the highest ids before a version.

    New labels get ids in the order of versions, within one in code-point order.
    """
    labels = _labels(typed, "valid_from")

    def members(name: str) -> DataFrame:
        _, table, id_col, label_col = DIMENSIONS[name]
        old = stored[table].select(F.col(id_col).cast("int").alias("id"), F.col(label_col).alias("label"))
        fresh = number_labels(labels[name].join(old, "label", "left_anti"), before[name], order=("valid_from", "label"))
        return old.withColumn("valid_from", F.lit(None).cast("int")).unionByName(fresh.select("id", "label", "valid_from"))

    dims = _write_dims(spark, {name: members(name) for name in DIMENSIONS}, path, "valid_from")
    release_labels(labels)
    added = reduce(DataFrame.unionAll, [
        dims[name].where(F.col("valid_from").isNotNull()).groupBy("valid_from").agg(F.max(spec[2]).alias("id")).select(F.lit(name).alias("dimension"), "valid_from", "id")
        for name, spec in DIMENSIONS.items()]).collect()

    def began(version: int) -> dict[str, int]:
        return {name: max([top, *(r["id"] for r in added if r["dimension"] == name and r["valid_from"] < version)]) for name, top in before.items()}

    return dims, began


def _successive(facts: DataFrame) -> DataFrame:
    """Facts with the version that replaces them as ``valid_until``, without those that were outdated when they came.

    ``facts`` holds each respondent's fact (of the oldest version: all of them) in every version that brings one.
    """
    place = F.when(F.col("source_file").isNotNull(), F.struct(*FILE_ORDER))
    respondent = Window.partitionBy("response_id")
    earlier = respondent.orderBy("valid_from").rangeBetween(Window.unboundedPreceding, -1)
    later = respondent.orderBy(F.desc("valid_from")).rangeBetween(Window.unboundedPreceding, -1)
    return (facts.withColumn("_newest", F.max(place).over(earlier)).where(F.col("_newest").isNull() | (place >= F.col("_newest"))).drop("_newest")
            .withColumn("valid_until", F.min("valid_from").over(later)))


def labelled_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Facts with labels in place of dimension ids; null where an id is null or has no member."""
    from pollstar.plans.reports import profile_view
    return profile_view(tables).drop("has_dangling_key")


def dimension_members(tables: dict[str, DataFrame]) -> DataFrame:
    """``(dimension, id, label)`` of the three dimensions of a star."""
    parts = []
    for name, (_, table, id_col, label_col) in DIMENSIONS.items():
        parts.append(tables[table].select(F.lit(name).alias("dimension"), F.col(id_col).alias("id"),
                                          F.col(label_col).alias("label")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def change_summary(typed: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Classify each incoming respondent as insert, update or unchanged."""
    merged = {}
    for name, labels in _dims_of(_labels(typed)):
        _, table, id_col, label_col = DIMENSIONS[name]
        merged[name] = as_table(merge_dimension(stored[table], labels.select("label"), id_col, label_col), name)
    incoming = incoming_facts(typed, merged)
    cols = [c for c in FACT_COLUMNS if c != "response_id"]
    old = (stored["response_facts"].groupBy("response_id")
           .agg(F.count(F.lit(1)).alias("stored_rows"),
                F.max(F.struct(*cols)).alias("_old")))
    j = incoming.join(old, "response_id", "left")
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), 1).otherwise(0) for c in cols]
    changed = sum(diffs[1:], diffs[0])
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    action = (F.when(stored_rows == 0, F.lit("insert"))
              .when((stored_rows == 1) & (changed == 0), F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return j.select("response_id", action.alias("action"), stored_rows.alias("stored_rows"),
                    F.when((stored_rows == 1) & (changed > 0), changed).cast("int").alias("changed_columns"))


# -- runners ---------------------------------------------------------------------------------

def _seeded_store(spark: SparkSession, base_dir: str, store_root: str | None) -> SnapshotStore:
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "star"))
    store.seed(base_dir)
    return store


def run_survey_first_load(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "star"))
    return first_load(spark, *read_exports(spark, base_dir), store, keep_versions=False)["response_facts"]


def run_survey_incremental_load(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    store = _seeded_store(spark, base_dir, store_root)
    batch = batch_identity(base_dir, "survey_export", "survey_export_legacy")
    return incremental_load(spark, *read_exports(spark, base_dir), store, batch, keep_versions=False)["response_facts"]


def run_upsert_facts(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    return run_survey_incremental_load(spark, base_dir, store_root)


def run_survey_load_restart(spark: SparkSession, base_dir: str, store_root: str | None = None,
                            stops: tuple[str, ...] = ("dimensions", "facts")) -> DataFrame:
    """Run the incremental load, stopping it at each step in ``stops`` first.

    Each stopped attempt leaves an unpublished folder; the final attempt with
    the same batch id completes and publishes exactly one new snapshot.
    """
    store = _seeded_store(spark, base_dir, store_root)
    batch = batch_identity(base_dir, "survey_export", "survey_export_legacy")
    current, legacy = read_exports(spark, base_dir)
    for step in stops:
        try:
            incremental_load(spark, current, legacy, store, batch, stop_after=step)
        except LoadInterrupted:
            pass
    return incremental_load(spark, current, legacy, store, batch)["response_facts"]


def run_sequential_batch_loads(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    store = _seeded_store(spark, base_dir, store_root)
    return dimension_members(sequential_loads(spark, *read_exports(spark, base_dir), store))


def run_upsert_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_summary(batch_records(*read_exports(spark, base_dir)), read_star(spark, base_dir))


def run_raw_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_violations(batch_records(*read_exports(spark, base_dir)))


def run_salary_percentile_from_raw(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """First load from the raw exports, then each salary's percentile in its country."""
    from pollstar.plans.analyses import salary_percentile
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "star"))
    star = first_load(spark, *read_exports(spark, base_dir), store, keep_versions=False)
    return salary_percentile(star["response_facts"], star["country_dim"])


def survey_etl(spark: SparkSession, store: SnapshotStore, current_csv: str | None = None,
               legacy_csv: str | None = None, batch_id: str | None = None) -> dict[str, DataFrame]:
    """Load the headed CSV exports of one or two folders that the store has not loaded yet.

    Files of both layouts may lie in one folder; each is read by its own header.  Files
    with the path, length and time of a loaded one are not read again, and
    files that were only rewritten with the same records are not loaded again.
    Without new files nothing changes.
    """
    folders = [path for path in (current_csv, legacy_csv) if path]
    if not folders:
        raise ValueError("give at least one CSV location")
    listed = reduce(DataFrame.unionByName, [listed_files(spark, path) for path in folders])
    known = store.loaded_files()
    fresh = listed.join(known, ["file", "length", "modified"], "left_anti")
    files = [r["file"] for r in fresh.select("file").collect()]
    if not files:
        if listed.isEmpty():
            raise EmptyInput(f"no CSV files under {', '.join(folders)}")
        return store.tables()
    records = staged_records(spark, files)
    read = fresh.join(file_digests(records), "file", "left").withColumn("digest", F.coalesce("digest", F.lit("0")))
    changed = read.join(known, ["file", "digest"], "left_anti").persist()
    contents = sorted(f"{r['file']} {r['digest']}" for r in changed.select("file", "digest").collect())
    if not contents:
        store.note_files(read, store.latest()["batch_id"])
        return store.tables()
    bid = batch_id or batch_identity("csv", *contents)
    rows = survey_fields(records.join(changed.select("file"), "file", "left_semi"), changed.select("file", "length", "modified"))
    store.note_files(read, bid)
    changed.unpersist()
    return load_batch(spark, rows, store, bid)


def load_single_file(spark: SparkSession, store: SnapshotStore, path: str, batch_id: str = "first-load") -> dict[str, DataFrame]:
    """Build a new star from one CSV export that holds a whole survey.

    The last record in the file wins, whatever dates or numbers it carries.
    The reading is shared among all workers.  ``store.facts`` then gives each fact's place in the file as ``line_no``.
    """
    return load_batch(spark, read_survey_files(spark, path, own_positions=False), store, batch_id, anew=True)


def run_withdraw_export_file(spark: SparkSession, base_dir: str, file: str | None = None, store_root: str | None = None) -> DataFrame:
    """Load both exports into a new star, take one file back (default: the current export's first) and give the facts with labels."""
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "star"))
    current, legacy = read_exports(spark, base_dir)
    first_load(spark, current, legacy, store)
    file = file or current.agg(F.min(F.struct("exported_at", "source_file"))["source_file"]).first()[0]
    return labelled_facts(withdraw_file(spark, store, file))


def run_dimension_label_history(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every export file on its own, in file order, and name the file that first brought each label."""
    store = _seeded_store(spark, base_dir, store_root)
    sequential_loads(spark, *read_exports(spark, base_dir), store)
    prefix = r"^file:[a-z]+:"  # of the batch ids that these loads have
    return label_history(spark, store).withColumn("first_batch", F.regexp_replace("first_batch", prefix, ""))


def load_history(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """One row per committed snapshot: version, batch id, commit time, folders and audit counts.

    Snapshots registered from existing tables (or created empty) carry no
    audit counts.
    """
    from pollstar.sources.store import COMMIT_SCHEMA
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(store.log_path)
    audits = []
    for c in commits.select("version", "path", "facts_path").collect():
        folder = c["facts_path"] or c["path"]
        try:
            audits.append(spark.read.parquet(f"{folder}/_load_audit.parquet")
                          .withColumn("version", F.lit(c["version"])))
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):  # only a snapshot without an audit may be passed over
                raise
    history = commits.select("version", "batch_id", "committed_at", "path", "facts_path")
    if audits:
        history = history.join(reduce(lambda a, b: a.unionByName(b), audits), "version", "left")
    return history.orderBy("version")


def run_load_history(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Seed a store with the stored star, load both exports, and list the committed snapshots."""
    store = _seeded_store(spark, base_dir, store_root)
    batch = batch_identity(base_dir, "survey_export", "survey_export_legacy")
    incremental_load(spark, *read_exports(spark, base_dir), store, batch)
    return load_history(spark, store)
