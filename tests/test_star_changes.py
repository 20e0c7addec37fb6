"""Stars that change over time: late and withdrawn files, repairs, resets and label origins.  All answers are made up."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.plans import comparisons, estimates, loads, repairs
from pollstar.schema import RESPONSE_FACTS
from pollstar.sources.catalog import described_star, publish_star, reset_star
from pollstar.sources.store import SnapshotStore, empty_store
from pollstar.streaming.ingest import apply_stream_batch

FIELDS = ("source_file string, line_no long, exported_at timestamp, ResponseId string, Country string, Employment string, DevType string, "
          "ConvertedCompYearly string, YearsCode string, LanguageHaveWorkedWith string, LanguageWantToWorkWith string, Age string, "
          "RemoteWork string, EdLevel string, MainBranch string")


def export(spark, day, *answers):
    """An export file of one day: (respondent, country, pay) per record."""
    when = dt.datetime(2026, 1, day)
    return spark.createDataFrame([(f"day{day}.csv", i, when, str(who), country, None, None, str(pay), "3", "Go;C", None, None, None, None, None)
                                  for i, (who, country, pay) in enumerate(answers, 1)], FIELDS)


def load(store, files, batch, stream=False):
    if stream:
        apply_stream_batch(store.spark, loads.survey_records(files, files.limit(0)), store, batch, count_mentions=True)
        return store.tables()
    return loads.incremental_load(store.spark, files, files.limit(0), store, batch)


def pay(star):
    facts = star["response_facts"].join(star["country_dim"], "country_id")
    return {(r.response_id, r.country, int(r.converted_comp_yearly)) for r in facts.collect()}


def test_older_files_never_replace_newer_facts(spark, scratch):
    store = empty_store(spark, scratch)
    load(store, export(spark, 5, (1, "Peru", 50), (2, "Mali", 50)), "a", stream=True)
    load(store, export(spark, 9, (1, "Peru", 90)), "b")
    load(store, export(spark, 3, (1, "Cuba", 30), (3, "Cuba", 30)), "c", stream=True)
    assert pay(store.tables()) == {(1, "Peru", 90), (2, "Mali", 50), (3, "Cuba", 30)}
    counts = spark.read.parquet(f"{store.latest()['facts_path']}/technology_counts.parquet")
    assert {(r.country, r.usage_count) for r in counts.where("technology = 'Go'").collect()} == {("Peru", 1), ("Mali", 1), ("Cuba", 1)}
    load(store, export(spark, 5, (1, "Peru", 50), (2, "Mali", 50)), "again")
    assert pay(store.tables()) == {(1, "Peru", 90), (2, "Mali", 50), (3, "Cuba", 30)}


def test_a_load_writes_only_its_buckets(spark, scratch):
    store = SnapshotStore(spark, scratch, buckets=64)
    loads.first_load(spark, export(spark, 1, *[(i, "Peru", i) for i in range(500)]), export(spark, 1).limit(0), store)
    before = store._folders(store.latest())
    assert len(before) == 64
    load(store, export(spark, 2, (7, "Peru", 1000)), "one")
    after = store._folders(store.latest())
    assert len(after) == 64 and sum(after[b] != before[b] for b in after) == 1
    assert pay(store.tables()) == {(i, "Peru", 1000 if i == 7 else i) for i in range(500)}


def files_of_days(spark, days):
    """One export file a day; respondent 1 answers in all of them, and each day has an answer and a country of its own."""
    return reduce(DataFrame.unionByName, [export(spark, d, (1, "Peru", d), (100 + d, f"Land {d % 3}", d)) for d in days])


def test_every_file_loaded_on_its_own_gives_a_version(spark, scratch):
    store = empty_store(spark, scratch)
    load(store, export(spark, 6, (1, "Cuba", 600), (7, "Mali", 6)), "before")
    files = files_of_days(spark, (5, 6, 7))
    loads.sequential_loads(spark, files, files.limit(0), store, groups=2)
    stars = [{(7, "Mali", 6), (1, "Cuba", 600)}, {(7, "Mali", 6), (1, "Cuba", 600), (105, "Land 2", 5)},  # day 5 is older than day 6
             {(7, "Mali", 6), (1, "Peru", 6), (105, "Land 2", 5), (106, "Land 0", 6)},
             {(7, "Mali", 6), (1, "Peru", 7), (105, "Land 2", 5), (106, "Land 0", 6), (107, "Land 1", 7)}]
    countries = ["Cuba", "Mali", "Land 2", "Peru", "Land 0", "Land 1"]  # in the order of their ids
    for version, (star, known) in enumerate(zip(stars, (2, 4, 5, 6), strict=True), start=1):
        tables = store.tables(version)
        assert pay(tables) == star and tables["response_facts"].count() == len(star)
        assert sorted(map(tuple, tables["country_dim"].collect())) == list(enumerate(countries[:known], start=1))
    assert [(c["batch_id"], c["ids_before"]["country"]) for c in store.commits()[2:]] == [
        ("file:current:day5.csv", 2), ("file:current:day6.csv", 4), ("file:current:day7.csv", 5)]
    history = {r.label: r.first_batch for r in loads.label_history(spark, store).collect()}
    assert history == dict(zip(countries, ["before", "before", *["file:current:day5.csv"] * 2, "file:current:day6.csv", "file:current:day7.csv"], strict=True))
    # Later loads and withdrawals build on these versions.
    load(store, export(spark, 9, (7, "Cuba", 9)), "after")
    assert pay(loads.withdraw_file(spark, store, "day7.csv")) == {(7, "Cuba", 9), (1, "Peru", 6), (105, "Land 2", 5), (106, "Land 0", 6)}


def test_files_before_a_rejected_one_are_loaded(spark, scratch):
    store = empty_store(spark, scratch)
    # A made-up label that is too long for the star.
    files = files_of_days(spark, range(1, 6)).withColumn("Country", F.when(F.col("source_file") == "day4.csv", "x" * 256).otherwise(F.col("Country")))
    with pytest.raises(loads.LoadRejected, match="day4.csv"):
        loads.sequential_loads(spark, files, files.limit(0), store, groups=1)
    assert [c["batch_id"] for c in store.commits()][1:] == [f"file:current:day{d}.csv" for d in (1, 2, 3)]
    loads.sequential_loads(spark, files_of_days(spark, range(1, 6)), files.limit(0), store)
    assert [c["batch_id"] for c in store.commits()][1:] == [f"file:current:day{d}.csv" for d in range(1, 6)]


def test_jobs_do_not_grow_with_the_number_of_files(spark, scratch):
    jobs = []
    for n in (2, 10):
        files = files_of_days(spark, range(1, n + 1))
        store = empty_store(spark, f"{scratch}/{n}")
        spark.sparkContext.setJobGroup(f"{n} files", "")
        loads.sequential_loads(spark, files, files.limit(0), store, groups=1)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n} files")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= 1.5 * jobs[0]


def test_withdrawn_files(spark, scratch, tmp_path):
    stored = str(tmp_path / "stored")
    facts = [(8, 1, None, None, Decimal(80), *[None] * 7), (8, 1, None, None, Decimal(81), *[None] * 7), (9, 1, None, None, Decimal(9), *[None] * 7)]
    spark.createDataFrame(facts, RESPONSE_FACTS).write.parquet(f"{stored}/response_facts.parquet")
    for table, columns in (("country_dim", "country_id int, country string"), ("employment_dim", "employment_id int, employment_type string"),
                           ("dev_type_dim", "dev_type_id int, developer_type string")):
        spark.createDataFrame([(1, "Oman")], columns).write.parquet(f"{stored}/{table}.parquet")
    store = SnapshotStore(spark, scratch)
    store.seed(stored)
    load(store, export(spark, 1, (1, "Peru", 1), (2, "Peru", 1)), "one")
    load(store, export(spark, 2, (1, "Mali", 2), (3, "Mali", 2), (8, "Mali", 2)), "two")
    full = load(store, export(spark, 3, (1, "Cuba", 3)), "three")
    everything, old = pay(full), {(8, "Oman", 80), (8, "Oman", 81), (9, "Oman", 9)}
    assert pay(loads.withdraw_file(spark, store, "day3.csv")) == {(1, "Mali", 2), (2, "Peru", 1), (3, "Mali", 2), (8, "Mali", 2), (9, "Oman", 9)}
    assert pay(loads.withdraw_file(spark, store, "day2.csv")) == {(1, "Peru", 1), (2, "Peru", 1)} | old
    version = store.latest()["version"]
    loads.withdraw_file(spark, store, "day2.csv")
    assert store.latest()["version"] == version
    with pytest.raises(ValueError):
        loads.withdraw_file(spark, store, "never loaded.csv")
    load(store, export(spark, 3, (1, "Cuba", 3)), "three again")
    load(store, export(spark, 2, (1, "Mali", 2), (3, "Mali", 2), (8, "Mali", 2)), "two again")
    assert pay(store.tables()) == everything
    history = {(r.dimension, r.label): r.first_batch for r in loads.label_history(spark, store).collect()}
    assert history == {("country", "Oman"): None, ("employment", "Oman"): None, ("developer_type", "Oman"): None,
                       ("country", "Peru"): "one", ("country", "Mali"): "two", ("country", "Cuba"): "three"}


def test_new_labels_never_take_ids_that_facts_refer_to(spark, scratch, tmp_path):
    stored = str(tmp_path / "stored")
    spark.createDataFrame([(5, 40, None, None, None, *[None] * 7)], RESPONSE_FACTS).write.parquet(f"{stored}/response_facts.parquet")
    for table, columns in (("country_dim", "country_id int, country string"), ("employment_dim", "employment_id int, employment_type string"),
                           ("dev_type_dim", "dev_type_id int, developer_type string")):
        spark.createDataFrame([(1, "Oman")], columns).write.parquet(f"{stored}/{table}.parquet")
    store = SnapshotStore(spark, scratch)
    store.seed(stored)
    load(store, export(spark, 1, (1, "Peru", 1)), "one")
    star = load(store, export(spark, 2, (2, "Mali", 1)), "two")
    assert {tuple(r) for r in star["country_dim"].collect()} == {(1, "Oman"), (41, "Peru"), (42, "Mali")}


def test_repaired_facts(spark, scratch):
    none = [None] * 3
    fine = (1, 1, 1, 9, Decimal(5), Decimal(2), "Go", None, "30", *none)
    rows = [fine, fine,
            (2, 1, None, None, Decimal(5), *none, None, *none), (2, 1, None, None, Decimal(6), *none, None, *none),
            (3, 7, None, None, None, *none, None, *none), (3, 1, None, None, None, *none, None, *none),
            (4, 1, None, None, None, *none, "x" * 101, *none), (5, 1, None, None, None, *none, "x" * 100, *none)]
    store = empty_store(spark, scratch + "/store")
    star = load(store, export(spark, 1, (6, "Peru", 1)), "one")
    spark.createDataFrame(rows, RESPONSE_FACTS).write.parquet(scratch + "/in/response_facts.parquet")
    star["country_dim"].write.parquet(scratch + "/in/country_dim.parquet")
    spark.createDataFrame([(1, "Full")], "employment_id int, employment_type string").write.parquet(scratch + "/in/employment_dim.parquet")
    star["dev_type_dim"].write.parquet(scratch + "/in/dev_type_dim.parquet")
    store = SnapshotStore(spark, scratch + "/repaired")
    store.seed(scratch + "/in")
    once = sorted(map(tuple, repairs.repair_star(spark, store)["response_facts"].collect()))
    assert once == [(*fine[:3], None, *fine[4:]), (5, 1, None, None, None, *none, "x" * 100, *none)]
    reasons = Counter((r.response_id, r.country_id, r.reason) for r in repairs.quarantine(spark, store).collect())
    assert reasons == {(2, 1, "conflicting_id"): 2, (3, 7, "dangling_country"): 1, (3, 1, "conflicting_id"): 1, (4, 1, "too_long"): 1}
    assert sorted(map(tuple, repairs.repair_star(spark, store)["response_facts"].collect())) == once
    assert repairs.quarantine(spark, store).count() == 0


def test_reset_star(spark, scratch):
    store = empty_store(spark, scratch + "/store")
    star = load(store, export(spark, 1, (1, "Peru", 1), (2, "Mali", 1)), "one")
    publish_star(spark, star, "reset_test", scratch + "/tables")
    assert spark.table("reset_test.country_dim").count() == 2
    reset_star(spark, store, "reset_test")
    rows = {(r.table_name, r.column_name): r for r in described_star(spark, "reset_test").collect()}
    assert len(rows) == 18 and {r.row_count for r in rows.values()} == {0} and all(r.table_comment for r in rows.values())
    age, key = rows["response_facts", "age"], rows["response_facts", "response_id"]
    assert (age.position, age.data_type, age.required, age.max_length, age.column_comment) == (9, "string", False, 100, None)
    assert (key.data_type, key.required, key.max_length) == ("bigint", True, None)
    assert {c for (_, c), r in rows.items() if r.max_length == 255} == {
        "country", "employment_type", "developer_type", "remote_work", "ed_level", "main_branch"}
    assert pay(store.tables()) == set()
    star = load(store, export(spark, 2, (3, "Togo", 1)), "two")
    assert [tuple(r) for r in star["country_dim"].collect()] == [(1, "Togo")]
    spark.sql("CREATE DATABASE managed_test")
    spark.sql("CREATE TABLE managed_test.country_dim (country_id int) USING parquet")
    with pytest.raises(ValueError):
        reset_star(spark, store, "managed_test")
    spark.sql("DROP DATABASE managed_test CASCADE")


def test_ranking_changes(spark):
    def star(*lists):
        facts = spark.createDataFrame([(i, 1, text) for i, text in enumerate(lists)], "response_id long, country_id int, language_worked_with string")
        return {"response_facts": facts, "country_dim": spark.createDataFrame([(1, "Peru")], "country_id int, country string")}

    found = {tuple(r)[1:] for r in comparisons.ranking_changes(star("A;A;A;B;B;C"), star("B;B;B;A;A;D;D"), k=2).collect()}
    assert found == {("A", 1, 2, 3, 2, "down"), ("B", 2, 1, 2, 3, "up")}
    found = {tuple(r)[1:] for r in comparisons.ranking_changes(star("A;A;B"), star("A;A;C;C;C"), k=2).collect()}
    assert found == {("A", 1, 2, 2, 2, "down"), ("B", 2, None, 1, 0, "left"), ("C", None, 1, 0, 3, "entered")}


def test_pay_estimates_beat_the_median_and_ignore_own_pay(spark):
    rows = [(i, i % 4, None if i % 3 else 1, Decimal(10_000 * (1 + i % 4) + i % 50), Decimal(i % 9), None, None, *[None] * 5) for i in range(1500)]
    rows = [(i, c, None, t, s if i % 10 else None, y, "Go" if i % 2 else None, None, None, None, None, None) for i, c, t, s, y, *_ in rows]
    facts = spark.createDataFrame(rows + rows[:5], RESPONSE_FACTS)
    found = estimates.salary_estimates(facts)
    errors = estimates.estimate_errors(found).first()
    assert found.count() == 1505 and errors["estimate_error"] < 0.3 * errors["median_error"]
    own = F.when(F.col("response_id") == 11, F.lit(10**12)).otherwise(F.col("converted_comp_yearly")).cast("decimal(15,2)")
    changed = estimates.salary_estimates(facts.withColumn("converted_comp_yearly", own))
    first, second = [[r.estimate for r in f.where("response_id = 11").collect()] for f in (found, changed)]
    assert len(first) == 1 and first == pytest.approx(second)
    unpaid = estimates.salary_estimates(facts.withColumn("converted_comp_yearly", F.lit(None).cast("decimal(15,2)")))
    assert {r.estimate for r in unpaid.collect()} == {0.0}
