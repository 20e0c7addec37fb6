import os
from collections import Counter

import pytest

from pollstar.plans import raw as R
from pollstar.sources import read_exports
from tests import brute
from tests.helpers import norm, rows_of


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


@pytest.fixture(scope="module", params=_dirs(), ids=["sf0.01", "odd"])
def data(request):
    return request.param, brute.records(request.param)


def _same(got, expected):
    assert len(got) == len(expected)
    assert Counter(got) == Counter(tuple(norm(x) for x in r) for r in expected)


def test_clean_fields(spark, data):
    d, recs = data
    got = rows_of(R.run_clean_survey_fields(spark, d))
    fields = list(brute.HEADERS)
    _same(got, [(r["source_file"], r["line_no"], *[brute.clean(r[f]) for f in fields]) for r in recs])


def test_parse_compensation(spark, data):
    d, recs = data
    got = rows_of(R.run_parse_compensation(spark, d))
    _same(got, [(r["source_file"], r["line_no"], r["comp_text"], *brute.money(r["comp_text"])) for r in recs])


def test_parse_years(spark, data):
    d, recs = data
    got = rows_of(R.run_parse_experience_years(spark, d))
    _same(got, [(r["source_file"], r["line_no"], r["years_text"], *brute.years(r["years_text"])) for r in recs])


def test_parse_ids(spark, data):
    d, recs = data
    got = rows_of(R.run_parse_response_ids(spark, d))
    _same(got, [(r["source_file"], r["line_no"], r["response_id_text"], *brute.response_id(r["response_id_text"]))
                for r in recs])


def test_split_lists(spark, data):
    d, recs = data

    def items(v):
        c = brute.clean(v)
        if c is None:
            return ()
        return tuple(x for x in (brute.clean(i) for i in c.split(";")) if x is not None)

    got = rows_of(R.run_split_language_lists(spark, d))
    _same(got, [(r["source_file"], r["line_no"], items(r["language_worked_with"]),
                 items(r["language_want_to_work_with"])) for r in recs])


def test_rejections(spark, data):
    d, recs = data
    got = rows_of(R.acceptance(*read_exports(spark, d)))
    exp = []
    for r in recs:
        rid, reason = brute.classify(r)
        exp.append((r["source_file"], r["line_no"], rid, reason is None, reason))
    _same(got, exp)


def test_latest_accepted(spark, data):
    d, recs = data
    best = {}
    positions = {}
    for r in recs:
        rid, reason = brute.classify(r)
        if reason:
            continue
        key = (r["exported_at"], r["source_file"], r["line_no"])
        positions.setdefault(rid, set()).add((r["source_file"], r["line_no"]))
        if rid not in best or key > best[rid][0]:
            best[rid] = (key, r)
    got = {row[0]: row for row in rows_of(R.run_latest_accepted_responses(spark, d))}
    assert set(got) == set(best)
    for rid, (key, r) in best.items():
        g = got[rid]
        assert g[1:3] == (r["source_file"], r["line_no"])
        assert g[4] == len(positions[rid])
        assert g[5] == brute.clean(r["country"])
        assert g[8] == norm(brute.money(r["comp_text"])[0])
        assert g[9] == norm(brute.years(r["years_text"])[0])


def test_load_audit_balances(spark, data):
    d, recs = data
    row = R.run_load_audit(spark, d).collect()[0]
    assert row["records_read"] == len(recs)
    assert row["accepted"] + row["skipped"] == row["records_read"]
    assert row["skipped_missing"] + row["skipped_bad_id"] == row["skipped"]
    reasons = Counter(brute.classify(r)[1] for r in recs)
    assert row["skipped_bad_id"] == reasons["bad_id"]
    assert row["countries"] == len({brute.clean(r["country"]) for r in recs} - {None})


def test_build_dimensions_code_point_order(spark, data):
    d, recs = data
    rows = R.run_build_dimensions(spark, d).collect()
    for dim, field in (("country", "country"), ("employment", "employment"), ("developer_type", "developer_type")):
        labels = sorted({brute.clean(r[field]) for r in recs} - {None}, key=lambda s: s.encode("utf-8"))
        got = sorted((r["id"], r["label"]) for r in rows if r["dimension"] == dim)
        assert got == list(enumerate(labels, start=1))


def test_response_versions(spark, data):
    d, recs = data
    hist = {}
    for r in recs:
        rid, reason = brute.classify(r)
        if reason is None:
            hist.setdefault(rid, set()).add((r["exported_at"], r["source_file"], r["line_no"], r["layout"],
                                             brute.clean(r["country"])))
    expected = []
    for rid, items in hist.items():
        ordered = sorted(items)
        for v, (e, f, ln, layout, country) in enumerate(ordered, start=1):
            expected.append((rid, v, f, ln, e, layout, country, v == len(ordered)))
    _same(rows_of(R.run_response_versions(spark, d)), expected)


def test_duplicate_report(spark, data):
    d, recs = data
    info = {}
    for r in recs:
        rid, reason = brute.classify(r)
        if reason is None:
            i = info.setdefault(rid, {"pos": set(), "n": 0, "files": set(), "legacy": False, "times": []})
            i["pos"].add((r["exported_at"], r["source_file"], r["line_no"]))
            i["n"] += 1
            i["files"].add(r["source_file"])
            i["legacy"] |= r["layout"] == "legacy"
            i["times"].append(r["exported_at"])
    expected = []
    for rid, i in info.items():
        if len(i["pos"]) >= 2:
            w = max(i["pos"])
            expected.append((rid, len(i["pos"]), i["n"] - len(i["pos"]), len(i["files"]), i["legacy"],
                             min(i["times"]), max(i["times"]), w[1], w[2]))
    _same(rows_of(R.run_duplicate_response_report(spark, d)), expected)


def test_batch_audit(spark, data):
    d, recs = data
    winners = {}
    for r in recs:
        rid, reason = brute.classify(r)
        if reason is None:
            k = (r["exported_at"], r["source_file"], r["line_no"])
            winners[rid] = max(winners.get(rid, k), k)
    per = {}
    for r in recs:
        rid, reason = brute.classify(r)
        p = per.setdefault(r["source_file"], {"t": r["exported_at"], "n": 0, "acc": 0, "ids": set(), "sup": set()})
        p["n"] += 1
        if reason is None:
            p["acc"] += 1
            p["ids"].add(rid)
            if winners[rid] != (r["exported_at"], r["source_file"], r["line_no"]):
                p["sup"].add((rid, r["line_no"]))
    expected = [(f, p["t"], p["n"], p["acc"], p["n"] - p["acc"], len(p["ids"]), len(p["sup"]))
                for f, p in per.items()]
    _same(rows_of(R.run_batch_audit_by_file(spark, d)), expected)


def test_first_non_empty_years(spark, data):
    d, recs = data
    import pyarrow.parquet as pq
    expected = []
    for table in ("survey_export", "survey_export_legacy"):
        for row in pq.read_table(f"{d}/{table}.parquet").to_pylist():
            text = next((brute.clean(row[h]) for h in ("YearsCode", "YearsCodePro", "YearsCodeProfessional")
                         if h in row and brute.clean(row[h]) is not None), None)
            expected.append((row["source_file"], row["line_no"], text, brute.years(text)[0]))
    _same(rows_of(R.run_first_non_empty_experience(spark, d)), expected)


def _wave_latest(recs):
    last = {}
    for r in recs:
        rid, reason = brute.classify(r)
        if reason is None:
            k = (r["layout"], rid)
            pos = (r["exported_at"], r["source_file"], r["line_no"])
            if k not in last or pos > last[k][0]:
                last[k] = (pos, r)
    return {k: v[1] for k, v in last.items()}


def _pct(a, b):
    from decimal import ROUND_HALF_UP, Decimal
    return (Decimal(100) * a / b).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_technology_trend(spark, data):
    d, recs = data
    latest = _wave_latest(recs)
    users, totals = Counter(), Counter()
    for (wave, _), r in latest.items():
        c = brute.clean(r["language_worked_with"])
        items = set() if c is None else {x for x in (brute.clean(i) for i in c.split(";")) if x}
        if items:
            totals[wave] += 1
            for t in items:
                users[(wave, t)] += 1
    techs = {t for _, t in users}
    expected = []
    for t in techs:
        lg = _pct(users[("legacy", t)], totals["legacy"]) if totals["legacy"] else _pct(0, 1)
        cu = _pct(users[("current", t)], totals["current"]) if totals["current"] else _pct(0, 1)
        expected.append((t, lg, cu, cu - lg))
    _same(rows_of(R.run_technology_trend_by_wave(spark, d)), expected)


def test_salary_trend(spark, data):
    d, recs = data
    from decimal import ROUND_HALF_UP, Decimal
    groups = {}
    for (wave, _), r in _wave_latest(recs).items():
        s = brute.money(r["comp_text"])[0]
        if s is not None:
            groups.setdefault((brute.clean(r["country"]), wave), []).append(s)
    expected = []
    for (c, w), xs in groups.items():
        xs = sorted(xs)
        median = next(x for x in xs if 2 * sum(y <= x for y in xs) >= len(xs))
        mean = (sum(xs) / len(xs)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        expected.append((c, w, len(xs), median, mean))
    _same(rows_of(R.run_salary_trend_by_wave(spark, d)), expected)


def test_label_variants(spark, data):
    import unicodedata
    d, recs = data
    counts = Counter(brute.clean(r["country"]) for r in recs)
    counts.pop(None, None)
    keys = {}
    for label in counts:
        keys.setdefault(unicodedata.normalize("NFC", label).lower(), []).append(label)
    expected = [(k, label, counts[label]) for k, labels in keys.items() if len(labels) > 1 for label in labels]
    _same(rows_of(R.run_label_variants_report(spark, d)), expected)


def test_merge_dimensions(spark, data):
    import pyarrow.parquet as pq
    d, recs = data
    expected = []
    for dim, field, table, id_col, label_col in (
            ("country", "country", "country_dim", "country_id", "country"),
            ("employment", "employment", "employment_dim", "employment_id", "employment_type"),
            ("developer_type", "developer_type", "dev_type_dim", "dev_type_id", "developer_type")):
        stored = {r[label_col]: r[id_col] for r in pq.read_table(f"{d}/{table}.parquet").to_pylist()}
        counts = Counter(brute.clean(r[field]) for r in recs)
        counts.pop(None, None)
        for label, i in stored.items():
            expected.append((dim, i, label, False, counts.get(label, 0)))
        top = max(stored.values())
        for n, label in enumerate(sorted((x for x in counts if x not in stored), key=lambda s: s.encode()), 1):
            expected.append((dim, top + n, label, True, counts[label]))
    _same(rows_of(R.run_merge_dimensions(spark, d)), expected)


def test_late_submissions(spark, data):
    import datetime as dt
    import pyarrow.parquet as pq
    d, _ = data
    per = {}
    for r in pq.read_table(f"{d}/survey_export.parquet").to_pylist():
        per.setdefault(r["source_file"], {})[r["line_no"]] = r
    expected = []
    for f, lines in per.items():
        e = next(iter(lines.values()))["exported_at"]
        subs = [r["submitted_at"] for r in lines.values()]
        late = sum(1 for s in subs if s is not None and s < e - dt.timedelta(days=3))
        lags = [(e - s).total_seconds() / 3600 for s in subs if s is not None]
        expected.append((f, e, len(lines), late, sum(s is None for s in subs), max(lags) if lags else None))
    _same(rows_of(R.run_late_submission_report(spark, d)), expected)
