"""Checks of jobs without a SQL form: brute force in Python over the same tables."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pollstar.plans import approx, reports
from pollstar.plans.analyses import run_salary_percentile
from pollstar.streaming import ingest
from tests import brute
from tests.helpers import rows_of


def _facts(d):
    facts = pq.read_table(f"{d}/response_facts.parquet").to_pylist()
    countries = {r["country_id"]: r["country"] for r in pq.read_table(f"{d}/country_dim.parquet").to_pylist()}
    return facts, countries


def _items(v):
    return [] if v is None else [x for x in (i.strip(" ") for i in v.split(";")) if x]


def test_pair_cooccurrence(spark, sf_dir):
    facts, _ = _facts(sf_dir)
    rows = [set(_items(r["language_worked_with"])) for r in facts if r["language_worked_with"] is not None]
    users = Counter(t for r in rows for t in r)
    together = Counter((a, b) for r in rows for a in r for b in r if a < b)
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(reports.run_technology_pair_cooccurrence(spark, sf_dir))}
    assert set(got) == set(together)
    for (a, b), n in together.items():
        assert got[(a, b)][0] == n
        assert math.isclose(got[(a, b)][1], n * len(rows) / (users[a] * users[b]), rel_tol=1e-9)


def test_outliers_and_fit(spark, sf_dir):
    facts, countries = _facts(sf_dir)
    by = defaultdict(list)
    for r in facts:
        if r["converted_comp_yearly"] is not None and r["country_id"] in countries:
            by[countries[r["country_id"]]].append(r)
    expected = set()
    for c, rs in by.items():
        xs = sorted(float(r["converted_comp_yearly"]) for r in rs)
        q1, q3 = np.percentile(xs, [25, 75])
        lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        expected |= {(r["response_id"], c) for r in rs if float(r["converted_comp_yearly"]) < lo
                     or float(r["converted_comp_yearly"]) > hi}
    got = {(r[0], r[1]) for r in rows_of(reports.run_compensation_outliers(spark, sf_dir))}
    assert got == expected
    fits = {r[0]: r for r in rows_of(reports.run_salary_experience_fit(spark, sf_dir))}
    for c, rs in by.items():
        pts = [(float(r["years_of_experience"]), float(r["converted_comp_yearly"])) for r in rs
               if r["years_of_experience"] is not None]
        if not pts:
            assert c not in fits
            continue
        x, y = np.array(pts).T
        assert fits[c][1] == len(pts)
        if len(set(x)) < 2:
            assert fits[c][2] is None
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert math.isclose(fits[c][2], slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(fits[c][3], intercept, rel_tol=1e-6, abs_tol=1e-3)


def test_approximations_within_bounds(spark, sf_dir):
    exact_rows = rows_of(run_salary_percentile(spark, sf_dir))
    exact = {r[:3]: float(r[3]) for r in exact_rows}
    approx_rows = rows_of(approx.run_approx_salary_percentile_rank(spark, sf_dir))
    assert Counter(r[:3] for r in approx_rows) == Counter(r[:3] for r in exact_rows)
    assert max(abs(float(r[3]) - exact[r[:3]]) for r in approx_rows) <= 1.0
    facts, countries = _facts(sf_dir)
    by = defaultdict(list)
    for r in facts:
        if r["converted_comp_yearly"] is not None and r["country_id"] in countries:
            by[countries[r["country_id"]]].append(r["converted_comp_yearly"])
    for row in approx.run_approx_salary_percentiles(spark, sf_dir).collect():
        xs = by[row["country"]]
        n = len(xs)
        assert row["n"] == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = row[col]
            assert sum(x < v for x in xs) <= p * n + 0.01 * n
            assert sum(x <= v for x in xs) >= p * n - 0.01 * n


def test_distinct_estimate(spark, sf_dir):
    recs = brute.records(sf_dir)
    ids = defaultdict(set)
    for r in recs:
        rid, reason = brute.classify(r)
        if reason is None:
            ids[brute.clean(r["country"])].add(rid)
    for row in approx.run_approx_distinct_respondents(spark, sf_dir).collect():
        exact = len(ids[row["country"]])
        if exact >= 1000:
            assert abs(row["respondents_estimate"] - exact) <= 0.05 * exact
        else:
            assert abs(row["respondents_estimate"] - exact) <= 50


def _land(spark, d, scratch, layouts=("current", "legacy")):
    tables = {"current": "survey_export", "legacy": "survey_export_legacy"}
    out = {"current": None, "legacy": None}
    for layout in layouts:
        df = spark.read.parquet(f"{d}/{tables[layout]}.parquet")
        files = [r[0] for r in df.groupBy("source_file").agg(F.min("exported_at").alias("t"))
                 .orderBy("t", "source_file").collect()]
        for i, f in enumerate(files):
            df.where(F.col("source_file") == f).coalesce(1).write.parquet(f"{scratch}/land/{layout}/{i:04d}")
        out[layout] = f"{scratch}/land/{layout}/*"
    return out


def test_stream_quarantine_and_counts(spark, scratch):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    land = _land(spark, d, scratch)
    recs = brute.records(d)
    q = ingest.streaming_quarantine(spark, ingest.export_stream(spark, land["current"], land["legacy"]),
                                    f"{scratch}/q", f"{scratch}/qc")
    expected = {(r["source_file"], r["line_no"], brute.classify(r)[1], r["response_id_text"], r["country"])
                for r in recs if brute.classify(r)[1]}
    got = rows_of(q)
    assert len(got) == len(set(got)) and set(got) == expected
    counts = ingest.streaming_country_counts(spark, ingest.export_stream(spark, land["current"], land["legacy"]),
                                             f"{scratch}/c", f"{scratch}/cc")
    pos, people = defaultdict(set), defaultdict(set)
    for r in recs:
        rid, reason = brute.classify(r)
        if reason is None:
            c = brute.clean(r["country"])
            pos[c].add((r["source_file"], r["line_no"]))
            people[c].add(rid)
    assert {r[0]: (r[1], r[2]) for r in rows_of(counts)} == {c: (len(pos[c]), len(people[c])) for c in pos}


def test_stream_daily_submissions(spark, scratch):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    land = _land(spark, d, scratch, layouts=("current",))
    got = rows_of(ingest.streaming_daily_submissions(spark, ingest.export_stream(spark, land["current"], None),
                                                     f"{scratch}/d", f"{scratch}/dc"))
    rows = pq.read_table(f"{d}/survey_export.parquet").to_pylist()
    files = sorted({(r["exported_at"], r["source_file"]) for r in rows})
    import datetime as dt
    seen_max = None
    expected = defaultdict(set)
    for _, f in files:
        batch = [r for r in rows if r["source_file"] == f]
        wm = None if seen_max is None else seen_max - dt.timedelta(days=7)
        for r in batch:
            s = r["submitted_at"]
            if s is None or (wm is not None and s < wm):
                continue
            c = brute.clean(r["Country"])
            if c is not None:
                expected[(s.astimezone(dt.timezone.utc).date(), c)].add((r["source_file"], r["line_no"]))
        m = max((r["submitted_at"] for r in batch if r["submitted_at"] is not None), default=None)
        seen_max = m if seen_max is None else max(seen_max, m or seen_max)
    assert Counter({(k[0].isoformat(), k[1]): len(v) for k, v in expected.items()}) == \
        Counter({(r[0] if isinstance(r[0], str) else r[0].isoformat(), r[1]): r[2] for r in got})


def test_stream_restart_with_more_files(spark, scratch):
    """Files landing after a stop are picked up by the restarted stream; nothing repeats."""
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = spark.read.parquet(f"{d}/survey_export.parquet")
    files = [r[0] for r in df.groupBy("source_file").agg(F.min("exported_at").alias("t"))
             .orderBy("t", "source_file").collect()]
    assert len(files) >= 2
    land = f"{scratch}/land/current"

    def deliver(i, f):
        df.where(F.col("source_file") == f).coalesce(1).write.parquet(f"{land}/{i:04d}")

    def run():
        stream = ingest.export_stream(spark, f"{land}/*", None)
        q = ingest.streaming_quarantine(spark, stream, f"{scratch}/q", f"{scratch}/qc")
        c = ingest.streaming_country_counts(spark, ingest.export_stream(spark, f"{land}/*", None),
                                            f"{scratch}/c", f"{scratch}/cc")
        return rows_of(q), rows_of(c)

    deliver(0, files[0])
    run()
    for i, f in enumerate(files[1:], start=1):
        deliver(i, f)
    q_after, c_after = run()

    fresh = f"{scratch}/fresh"
    stream = ingest.export_stream(spark, f"{land}/*", None)
    q_once = rows_of(ingest.streaming_quarantine(spark, stream, f"{fresh}/q", f"{fresh}/qc"))
    c_once = rows_of(ingest.streaming_country_counts(spark, ingest.export_stream(spark, f"{land}/*", None),
                                                     f"{fresh}/c", f"{fresh}/cc"))
    assert Counter(q_after) == Counter(q_once) and len(q_after) == len(set(q_after))
    assert Counter(c_after) == Counter(c_once)


def test_segments_cover_every_row(spark, sf_dir):
    from pollstar.plans import segments
    facts = spark.read.parquet(f"{sf_dir}/response_facts.parquet")
    assigned = segments.run_segment_assignments(spark, sf_dir)
    assert assigned.count() == facts.count()
    profiles = segments.run_respondent_segments(spark, sf_dir).collect()
    assert sum(r["respondents"] for r in profiles) == facts.count()
    assert all(r["distance"] >= 0 for r in assigned.select("distance").collect())
    sizes = Counter(r["segment"] for r in assigned.select("segment").collect())
    assert sorted(sizes.values()) == sorted(r["respondents"] for r in profiles)
