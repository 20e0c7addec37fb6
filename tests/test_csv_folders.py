"""Folders of CSV exports that grow, differ in their headers or have ragged lines.  All answers are made up."""

import os

import pytest

from pollstar.functions.numbers import parse_money, with_money
from pollstar.plans import loads
from pollstar.sources.store import empty_store


def write(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as out:
        out.write("\n".join(lines) + "\n" if lines else "")


def test_new_files_of_a_known_folder_are_loaded(spark, scratch):
    header = "ResponseId,Country,Employment,DevType,ConvertedCompYearly,YearsCode,LanguageHaveWorkedWith,LanguageWantToWorkWith,Age,RemoteWork,EdLevel,MainBranch"
    write(scratch + "/in", "a.csv", header, "1,Peru,Full,Dev,10,1,C,C,30,No,BSc,Dev")
    store = empty_store(spark, scratch + "/star")
    loads.survey_etl(spark, store, scratch + "/in")
    version = store.latest()["version"]
    loads.survey_etl(spark, store, scratch + "/in")
    assert store.latest()["version"] == version
    write(scratch + "/in", "b.csv", header, "2,Mali,Full,Dev,20,2,C,C,31,No,BSc,Dev")
    star = loads.survey_etl(spark, store, scratch + "/in")
    assert {r.response_id for r in star["response_facts"].collect()} == {1, 2}


def test_unusual_numbers_do_not_overflow(spark):
    texts = {"𝟏𝟐": 12, "0e50": 0, "1e-99999999999": 0, "٣": 3, "-0_0.0E9": 0, "1e50": None, "12.345": 12.35}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    value, overflow = parse_money("t")
    for rows in (df.select("t", value.alias("v"), overflow.alias("o")).collect(),
                 with_money(df, "t", "v", "o").select("t", "v", "o").collect()):
        assert {r.t: None if r.v is None else float(r.v) for r in rows} == texts
        assert {r.t for r in rows if r.o} == {"1e50"}
