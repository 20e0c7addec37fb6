import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pollstar.plans import loads as L
from pollstar.plans.analyses import top_technologies
from pollstar.plans.reports import check_star_constraints, profile_view
from pollstar.sources import read_exports, read_star
from pollstar.sources.store import SnapshotStore
from pollstar.streaming import ingest
from tests import brute
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _labels(tables):
    return Counter(rows_of(profile_view(tables).drop("has_dangling_key")))


def _store(spark, scratch, seed=None):
    s = SnapshotStore(spark, os.path.join(scratch, "store"))
    if seed:
        s.seed(seed)
    return s


def test_first_load(spark, small, scratch):
    star = L.first_load(spark, *read_exports(spark, small), _store(spark, scratch))
    recs = brute.records(small)
    ids = {brute.classify(r)[0] for r in recs if brute.classify(r)[1] is None}
    facts = star["response_facts"]
    assert facts.count() == len(ids)
    assert {r[0] for r in facts.select("response_id").collect()} == ids
    violations = check_star_constraints(star).collect()
    assert not [v for v in violations if v["rule"] in ("duplicate_key", "dangling_reference", "null_required")]
    countries = sorted({brute.clean(r["country"]) for r in recs} - {None}, key=lambda s: s.encode())
    assert sorted(rows_of(star["country_dim"])) == list(enumerate(countries, start=1))


def test_incremental_load_keeps_ids_and_unrelated_rows(spark, small, scratch):
    store = _store(spark, scratch, small)
    stored = read_star(spark, small)
    new = L.incremental_load(spark, *read_exports(spark, small), store, "b1")
    for table, id_col in (("country_dim", "country_id"), ("employment_dim", "employment_id"),
                          ("dev_type_dim", "dev_type_id")):
        old = set(rows_of(stored[table]))
        merged = rows_of(new[table])
        assert old <= set(merged)
        top = max(r[0] for r in old | set(rows_of(stored["response_facts"].select(F.coalesce(id_col, F.lit(0))))))
        added = sorted((r for r in merged if r not in old), key=lambda r: r[0])
        assert [r[0] for r in added] == list(range(top + 1, top + 1 + len(added)))
        assert [r[1] for r in added] == sorted((r[1] for r in added), key=lambda s: s.encode())
    incoming = {r[0] for r in L.batch_records(*read_exports(spark, small)).where("accepted")
                .select("response_id").distinct().collect()}
    facts = rows_of(new["response_facts"])
    assert Counter(r[0] for r in facts if r[0] in incoming) == Counter({i: 1 for i in incoming})
    kept_old = Counter(r for r in rows_of(stored["response_facts"]) if r[0] not in incoming)
    assert Counter(r for r in facts if r[0] not in incoming) == kept_old


def test_reload_and_restart_change_nothing(spark, small, scratch):
    store = _store(spark, scratch, small)
    exports = read_exports(spark, small)
    first = L.incremental_load(spark, *exports, store, "b1")
    snap = Counter(rows_of(first["response_facts"]))
    dims = {t: set(rows_of(first[t])) for t in ("country_dim", "employment_dim", "dev_type_dim")}
    again = L.incremental_load(spark, *exports, store, "b2")
    assert Counter(rows_of(again["response_facts"])) == snap
    assert {t: set(rows_of(again[t])) for t in dims} == dims
    assert L.incremental_load(spark, *exports, store, "b2") is not None
    assert [c["batch_id"] for c in store.commits()] == ["seed", "b1", "b2"]

    other = _store(spark, os.path.join(scratch, "restart"), small)
    for step in ("dimensions", "facts"):
        with pytest.raises(L.LoadInterrupted):
            L.incremental_load(spark, *exports, other, "b1", stop_after=step)
        assert other.latest()["version"] == 0
    recorded = other.progress("b1", 1)
    assert set(recorded) == {"dimensions", "facts"}
    done = L.incremental_load(spark, *exports, other, "b1")
    assert Counter(rows_of(done["response_facts"])) == snap
    final = other.latest()
    assert (final["path"], final["facts_path"]) == (recorded["dimensions"], recorded["facts"])


def test_limit_breach_writes_nothing(spark, small, scratch):
    store = _store(spark, scratch, small)
    current, legacy = read_exports(spark, small)
    # Made-up record for the test: a 256-character country label.
    bad = current.limit(1).withColumn("Country", F.lit("x" * 256)).withColumn("line_no", F.lit(999999))
    with pytest.raises(L.LoadRejected):
        L.incremental_load(spark, current.unionByName(bad), legacy, store, "bad")
    assert [c["batch_id"] for c in store.commits()] == ["seed"]


def test_sequential_loads_match_one_load(spark, small, scratch):
    exports = read_exports(spark, small)
    once = L.incremental_load(spark, *exports, _store(spark, os.path.join(scratch, "a"), small), "all")
    per_file = L.sequential_loads(spark, *exports, _store(spark, os.path.join(scratch, "b"), small))
    assert _labels(per_file) == _labels(once)


def _land(spark, small, scratch):
    current, legacy = read_exports(spark, small)
    dirs = {}
    for name, df in (("current", current), ("legacy", legacy)):
        files = [r[0] for r in df.select("source_file").distinct().orderBy("source_file").collect()]
        for i, f in enumerate(files):
            df.where(F.col("source_file") == f).coalesce(1).write.parquet(f"{scratch}/land/{name}/{i:04d}")
        dirs[name] = f"{scratch}/land/{name}/*"
    return dirs


def test_stream_ingest_matches_batch_load(spark, small, scratch):
    exports = read_exports(spark, small)
    once = L.incremental_load(spark, *exports, _store(spark, os.path.join(scratch, "a"), small), "all")
    land = _land(spark, small, scratch)
    store = _store(spark, os.path.join(scratch, "s"), small)
    stream = ingest.export_stream(spark, land["current"], land["legacy"])
    ingest.streaming_ingest(spark, stream, store, f"{scratch}/ckpt", f"{scratch}/answers")
    assert _labels(store.tables()) == _labels(once)
    expected = Counter(rows_of(top_technologies(once["response_facts"], once["country_dim"])))
    assert Counter(rows_of(ingest.latest_answer(spark, f"{scratch}/answers"))) == expected
    # A restart with the same checkpoint finds no new files and changes nothing.
    version = store.latest()["version"]
    ingest.streaming_ingest(spark, ingest.export_stream(spark, land["current"], land["legacy"]), store,
                            f"{scratch}/ckpt", f"{scratch}/answers")
    assert store.latest()["version"] == version


def test_sequential_loads_number_labels_by_first_file(spark, small, scratch):
    import pyarrow.parquet as pq
    store = _store(spark, scratch, small)
    members = rows_of(L.run_sequential_batch_loads(spark, small, store_root=store.root))
    recs = brute.records(small)
    order = sorted({(r["exported_at"], r["source_file"]) for r in recs})
    expected = []
    used = {c: [i for i in col.to_pylist() if i is not None] for c, col in zip(
        *(lambda t: (t.column_names, t.columns))(pq.read_table(f"{small}/response_facts.parquet", columns=["country_id", "employment_id", "dev_type_id"])), strict=True)}
    for dim, field, table, id_col, label_col in (
            ("country", "country", "country_dim", "country_id", "country"),
            ("employment", "employment", "employment_dim", "employment_id", "employment_type"),
            ("developer_type", "developer_type", "dev_type_dim", "dev_type_id", "developer_type")):
        ids = {r[label_col]: r[id_col] for r in pq.read_table(f"{small}/{table}.parquet").to_pylist()}
        for _, f in order:
            new = sorted({brute.clean(r[field]) for r in recs if r["source_file"] == f} - set(ids) - {None},
                         key=lambda s: s.encode())
            top = max([*ids.values(), *used[id_col]])
            ids.update({label: top + i for i, label in enumerate(new, start=1)})
        expected += [(dim, i, label) for label, i in ids.items()]
    assert Counter(members) == Counter(expected)


def test_load_history_lists_commits_with_audits(spark, small, scratch):
    hist = L.run_load_history(spark, small, store_root=f"{scratch}/hist").collect()
    assert [r["version"] for r in hist] == [0, 1]
    assert hist[0]["batch_id"] == "seed" and hist[0]["records_read"] is None
    assert hist[1]["records_read"] == brute.records(small).__len__()


def test_limits_are_checked_in_one_pass(spark):
    """All partitions are looked at by one job, and the first broken limits are named wherever they lie."""
    long_label = F.when(F.col("id") % 10 == 0, F.repeat(F.lit("x"), F.lit(300))).otherwise("Chile")
    records = spark.range(0, 40, 1, 20).select(
        F.lit("a.csv").alias("source_file"), (39 - F.col("id")).alias("line_no"), long_label.alias("country"), F.lit(True).alias("accepted"),
        *[F.lit("x").alias(c) for c in ("employment", "developer_type", "age", "remote_work", "ed_level", "main_branch")],
        F.lit(False).alias("comp_overflow"), F.lit(False).alias("years_overflow"))
    with pytest.raises(L.LoadRejected, match="a.csv:9 label_too_long, a.csv:19 label_too_long"):
        L.check_limits(records, sample=2)
    spark.sparkContext.setJobGroup("limits", "limits")
    L.check_limits(records.where("line_no % 10 <> 9"))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("limits")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1
