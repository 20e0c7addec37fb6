"""Small hand-made inputs for the value rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pollstar.functions import clean_items, clean_text
from pollstar.functions.numbers import parse_money, with_id, with_money, with_years
from pollstar.operators.ranking import top_k_per_group
from pollstar.plans import analyses as A
from pollstar.plans.reports import load_verification


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return fn(df).collect()


def test_clean_text(spark):
    rows = _one(spark, ["", "  ", None, "\t a ", "NA", " Germany ", "　x　", "\x1cy\x1f"],
                lambda d: d.select(clean_text("v").alias("c")))
    assert [r.c for r in rows] == [None, None, None, "a", "NA", "Germany", "x", "y"]


def test_money(spark):
    cases = {"$1,200.505": Decimal("1200.51"), "-1.005": Decimal("-1.01"), "1e3": Decimal("1000.00"),
             "1_000": Decimal("1000.00"), "1.234,56": Decimal("1.23"), "NA": None, "$": None, "€5": None,
             "NaN": None, "Infinity": None, "85k": None, "1__000": Decimal("1000.00"), "_1000": Decimal("1000.00"), "$ 1000_": Decimal("1000.00"),
             "$ 1,200": Decimal("1200.00"), "_": None, "_ 5": None, "€ 5": None, "9999999999999.99": Decimal("9999999999999.99"),
             "٣٤": Decimal("34.00")}
    rows = _one(spark, list(cases), lambda d: with_money(d, "v").select("v", "salary", "comp_overflow"))
    assert {r.v: r.salary for r in rows} == cases
    rows = _one(spark, list(cases), lambda d: d.select("v", parse_money("v")[0].alias("salary")))
    assert {r.v: r.salary for r in rows} == cases
    over = _one(spark, ["9999999999999.995", "1e400"], lambda d: with_money(d, "v"))
    assert all(r.salary is None and r.comp_overflow for r in over)


def test_years(spark):
    cases = {"LESS THAN 1 YEAR": Decimal("0.50"), "<1": Decimal("0.50"), "< 1": Decimal("0.50"),
             "More than 50 years": Decimal("50.00"), ">50": Decimal("50.00"), "> 50": Decimal("50.00"),
             "60": Decimal("60.00"), "1,000": None, "5 years": None, "2.5": Decimal("2.50")}
    rows = _one(spark, list(cases), lambda d: with_years(d, "v"))
    assert {r.v: r.years for r in rows} == cases


def test_ids(spark):
    cases = {"007": (7, "ok"), "+7": (7, "ok"), "0": (0, "ok"), "1_0": (10, "ok"), "1.0": (None, "invalid"),
             "1e3": (None, "invalid"), "x9": (None, "invalid"), "R_12": (None, "invalid"),
             "9223372036854775808": (None, "invalid"), " ": (None, "missing"), "١": (None, "invalid")}
    rows = _one(spark, list(cases), lambda d: with_id(d, "v"))
    assert {r.v: (r.parsed_id, r.id_status) for r in rows} == cases


def test_split_lists(spark):
    rows = _one(spark, ["a; b;;a", None, ";", "NA"], lambda d: d.select(clean_items("v").alias("i")))
    assert [r.i for r in rows] == [["a", "b", "a"], [], [], ["NA"]]


def test_percentile_rounds_exactly(spark):
    facts = spark.createDataFrame([(i, 1, None, None, Decimal(i), None, None, None, None, None, None, None)
                                   for i in range(1, 162)],
                                  "response_id bigint, country_id int, employment_id int, dev_type_id int, "
                                  "converted_comp_yearly decimal(15,2), years_of_experience decimal(10,2), "
                                  "language_worked_with string, language_want_to_work_with string, age string, "
                                  "remote_work string, ed_level string, main_branch string")
    countries = spark.createDataFrame([(1, "X")], "country_id int, country string")
    got = {r.response_id: r.percentile for r in A.salary_percentile(facts, countries).collect()}
    assert got[24] == Decimal("14.38")


def test_peer_mean_rounds_once(spark):
    rows = [(i, 1, None, 1, Decimal("1.00") if i < 50 else Decimal("0.00")) for i in range(10_001)]
    facts = spark.createDataFrame(rows, "response_id bigint, country_id int, employment_id int, dev_type_id int, "
                                        "converted_comp_yearly decimal(15,2)")
    out = A.compensation_comparison(facts, spark.createDataFrame([(1, "X")], "country_id int, country string"),
                                    spark.createDataFrame([(1, "D")], "dev_type_id int, developer_type string"))
    assert {r.average_peer_salary for r in out.collect()} == {Decimal("0.00")}


@pytest.mark.parametrize("collation,first", [(None, "PHP"), ("UNICODE", "Perl")])
def test_tie_break_collation(spark, collation, first):
    counts = spark.createDataFrame([("X", "PHP", 3), ("X", "Perl", 3)], "country string, technology string, n long")
    top = top_k_per_group(counts, ["country"], "n", "technology", 1, collation=collation).collect()
    assert [r.technology for r in top] == [first]


@pytest.mark.parametrize("countries,facts,status", [(100, 50_000, "WARNING"), (101, 50_001, "PASS")])
def test_verification_thresholds(spark, countries, facts, status):
    star = {"country_dim": spark.range(countries), "employment_dim": spark.range(1),
            "dev_type_dim": spark.range(1),
            "response_facts": spark.range(facts).withColumn("converted_comp_yearly", F.lit(None))}
    got = {r.check_name: r.status for r in load_verification(star).collect()}
    assert got["countries"] == status and got["facts"] == status


def test_null_tokens_opt_in(spark):
    rows = _one(spark, ["NA", " NA ", "N/A", "x"], lambda d: d.select(clean_text("v", ("NA", "N/A")).alias("c")))
    assert [r.c for r in rows] == [None, None, None, "x"]
