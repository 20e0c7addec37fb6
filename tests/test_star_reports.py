import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pollstar.operators.quality import raw_violations
from pollstar.operators.records import survey_records, typed_records
from pollstar.plans import loads, reports
from pollstar.sources import read_exports
from tests import brute
from tests.helpers import norm, rows_of


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


@pytest.fixture(scope="module", params=_dirs(), ids=["sf0.01", "odd"])
def star(request):
    d = request.param
    t = {n: pq.read_table(f"{d}/{n}.parquet").to_pylist()
         for n in ("country_dim", "employment_dim", "dev_type_dim", "response_facts")}
    return d, t


def _same(got, expected):
    assert Counter(got) == Counter(tuple(norm(x) for x in r) for r in expected)


def test_profile_view(spark, star):
    d, t = star
    cmap = {r["country_id"]: r["country"] for r in t["country_dim"]}
    emap = {r["employment_id"]: r["employment_type"] for r in t["employment_dim"]}
    dmap = {r["dev_type_id"]: r["developer_type"] for r in t["dev_type_dim"]}
    expected = []
    for f in t["response_facts"]:
        dangling = any(f[k] is not None and f[k] not in m for k, m in
                       (("country_id", cmap), ("employment_id", emap), ("dev_type_id", dmap)))
        expected.append((f["response_id"], cmap.get(f["country_id"]), emap.get(f["employment_id"]),
                         dmap.get(f["dev_type_id"]), f["converted_comp_yearly"], f["years_of_experience"],
                         f["language_worked_with"], f["language_want_to_work_with"], f["age"], f["remote_work"],
                         f["ed_level"], f["main_branch"], dangling))
    _same(rows_of(reports.run_response_profile_view(spark, d)), expected)


def test_star_constraints(spark, star):
    d, t = star
    expected = []
    for table, id_col, label_col in (("country_dim", "country_id", "country"),
                                     ("employment_dim", "employment_id", "employment_type"),
                                     ("dev_type_dim", "dev_type_id", "developer_type")):
        rows = t[table]
        for col in (id_col, label_col):
            c = Counter(r[col] for r in rows if r[col] is not None)
            expected += [("duplicate_key", table, str(k), n) for k, n in c.items() if n > 1]
        nulls = sum(1 for r in rows if r[id_col] is None or r[label_col] is None)
        if nulls:
            expected.append(("null_required", table, None, nulls))
        expected += [("too_long", table, str(r[id_col]), 1) for r in rows
                     if r[label_col] is not None and len(r[label_col]) > 255]
        ids = {r[id_col] for r in rows}
        fact_col = Counter(f[id_col] for f in t["response_facts"] if f[id_col] is not None and f[id_col] not in ids)
        expected += [("dangling_reference", "response_facts", f"{id_col}={k}", n) for k, n in fact_col.items()]
    facts = t["response_facts"]
    c = Counter(f["response_id"] for f in facts if f["response_id"] is not None)
    expected += [("duplicate_key", "response_facts", str(k), n) for k, n in c.items() if n > 1]
    nulls = sum(1 for f in facts if f["response_id"] is None or f["country_id"] is None)
    if nulls:
        expected.append(("null_required", "response_facts", None, nulls))
    for f in facts:
        for col, lim in (("age", 100), ("remote_work", 255), ("ed_level", 255), ("main_branch", 255)):
            if f[col] is not None and len(f[col]) > lim:
                expected.append(("too_long", "response_facts", str(f["response_id"]), 1))
    _same(rows_of(reports.run_check_star_constraints(spark, d)), expected)


def test_verification_counts(spark, star):
    d, t = star
    n_facts = len(t["response_facts"])
    expected = [("countries", len(t["country_dim"]), "PASS" if len(t["country_dim"]) > 100 else "WARNING"),
                ("facts", n_facts, "PASS" if n_facts > 50000 else "WARNING"),
                ("employment_types", len(t["employment_dim"]), "INFO"),
                ("developer_types", len(t["dev_type_dim"]), "INFO"),
                ("facts_with_salary", sum(f["converted_comp_yearly"] is not None for f in t["response_facts"]),
                 "INFO")]
    _same(rows_of(reports.run_load_verification(spark, d)), expected)


def test_salary_by_technology(spark, star):
    d, t = star
    groups = defaultdict(list)
    for f in t["response_facts"]:
        if f["converted_comp_yearly"] is None or f["language_worked_with"] is None:
            continue
        for tech in {x for x in (i.strip(" ") for i in f["language_worked_with"].split(";")) if x}:
            groups[tech].append(f["converted_comp_yearly"])
    expected = []
    for tech, xs in groups.items():
        xs = sorted(xs)
        median = next(x for x in xs if 2 * sum(y <= x for y in xs) >= len(xs))
        mean = (sum(xs) / len(xs)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        expected.append((tech, len(xs), mean, median, xs[0], xs[-1]))
    _same(rows_of(reports.run_salary_by_technology(spark, d)), expected)


def test_change_summary(spark, star):
    d, t = star
    out = {r[0]: r for r in rows_of(loads.run_upsert_change_summary(spark, d))}
    stored = defaultdict(list)
    for f in t["response_facts"]:
        stored[f["response_id"]].append(f)
    recs = brute.records(d)
    incoming = {brute.classify(r)[0] for r in recs if brute.classify(r)[1] is None}
    assert set(out) == incoming
    for rid, row in out.items():
        n = len(stored.get(rid, []))
        assert row[2] == n
        if n == 0:
            assert row[1] == "insert" and row[3] is None
        elif n > 1:
            assert row[1] == "update" and row[3] is None
        else:
            assert row[1] in ("update", "unchanged")
            assert (row[3] is None) == (row[1] == "unchanged")


def test_raw_limits_found(spark, star):
    d, _ = star
    current, legacy = read_exports(spark, d)
    # Made-up records for the test: each breaks one limit of the star.
    bad = current.limit(1)
    cases = [bad.withColumn("line_no", F.lit(-1)).withColumn("Country", F.lit("c" * 256)),
             bad.withColumn("line_no", F.lit(-2)).withColumn("Age", F.lit("a" * 101)),
             bad.withColumn("line_no", F.lit(-3)).withColumn("EdLevel", F.lit("e" * 256)),
             bad.withColumn("line_no", F.lit(-4)).withColumn("ConvertedCompYearly", F.lit("9999999999999.995")),
             bad.withColumn("line_no", F.lit(-5)).withColumn("YearsCode", F.lit("1e9")),
             bad.withColumn("line_no", F.lit(-6)).withColumn("Age", F.lit("a" * 100))
             .withColumn("ConvertedCompYearly", F.lit("9999999999999.99"))]
    mixed = current
    for c in cases:
        mixed = mixed.unionByName(c.withColumn("ResponseId", F.lit("123")))
    found = {(r["line_no"], r["rule"]) for r in raw_violations(typed_records(survey_records(mixed, legacy)))
             .where(F.col("line_no") < 0).collect()}
    assert found == {(-1, "label_too_long"), (-2, "age_too_long"), (-3, "text_too_long"),
                     (-4, "comp_overflow"), (-5, "years_overflow")}


def test_fact_layout_keeps_rows_and_clusters(spark, star, tmp_path):
    d, t = star
    out = reports.clustered_facts(spark.read.parquet(f"{d}/response_facts.parquet"), str(tmp_path / "facts"))
    _same(rows_of(out), [tuple(r.values()) for r in t["response_facts"]])
    files = sorted((tmp_path / "facts").glob("part-*.parquet"))
    firsts = [pq.read_table(f, columns=["country_id"]).column(0).to_pylist() for f in files]
    firsts = [min(x for x in f if x is not None) for f in firsts if any(x is not None for x in f)]
    assert firsts == sorted(firsts)
