"""A twelve-record survey through CSV load and the five analyses, row order included."""

import pytest

from pollstar.plans import analyses as A
from pollstar.plans import loads as L
from pollstar.sources.store import empty_store
from tests.helpers import norm

# Made-up survey answers for the test, with blanks, 'NA', repeated ids, a
# bad id, money with '$' and ',', and list items with spaces and repeats.
TINY_SURVEY = """ResponseId,Country,Employment,DevType,ConvertedCompYearly,YearsCode,LanguageHaveWorkedWith,LanguageWantToWorkWith
1,Chile,Full-time,Backend,100,5,Python;SQL,Rust;Go
2,Chile,Full-time,Backend,"$1,200.505",5,Go; Python;;SQL,Rust;Python
3, Chile ,Part-time,Backend,100,Less than 1 year,C;Java;Lua;SQL;SQL,Zig
4,Chile,,,300,5,MicroPython;python,Zig
5,Kenya,Full-time,Data,999,1,Cobol,Cobol
6,Kenya,Full-time,Data,NA,NA,NA,NA
7,NA,NA,NA,300,5,Python;Python,NA
8,,Retired,Ghost,700,3,Python,Rust
x9,Nepal,Student,Data,800,3,Python,Rust
,Chile,Student,Data,900,3,Python,Rust
5,Kenya,Full-time,Data,500,More than 50 years,Python,Go;Go;Rust
10,Kenya,Full-time,Backend;Data,250,,,
"""

EXPECTED = {
    "salary_percentile": """2|Chile|1200.51|100.00
4|Chile|300.00|66.67
1|Chile|100.00|0.00
3|Chile|100.00|0.00
5|Kenya|500.00|100.00
10|Kenya|250.00|0.00
7|NA|300.00|0.00""",
    "top_technologies": """Chile|SQL|4|1
Chile|Python|2|2
Chile|C|1|3
Chile|Go|1|4
Chile|Java|1|5
Kenya|NA|1|1
Kenya|Python|1|2
NA|Python|2|1""",
    "compensation_rank": """3|Chile|0.50|100.00|1
2|Chile|5.00|1200.51|1
4|Chile|5.00|300.00|2
7|NA|5.00|300.00|2
1|Chile|5.00|100.00|4
5|Kenya|50.00|500.00|1""",
    "desired_technologies": """Go|3|1
Rust|3|2
NA|1|3""",
    "compensation_comparison": """2|Chile|Backend|1200.51|466.84|733.67
1|Chile|Backend|100.00|466.84|-366.84
3|Chile|Backend|100.00|466.84|-366.84
10|Kenya|Backend;Data|250.00|250.00|0.00
5|Kenya|Data|500.00|500.00|0.00
7|NA|NA|300.00|300.00|0.00""",
}


@pytest.fixture(scope="module")
def tiny_star(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tiny")
    folder = root / "csv"
    folder.mkdir()
    (folder / "survey.csv").write_text(TINY_SURVEY, encoding="utf-8")
    store = empty_store(spark, str(root / "store"))
    return L.survey_etl(spark, store, current_csv=str(folder)), store


def test_load_counts(spark, tiny_star):
    star, store = tiny_star
    assert star["response_facts"].count() == 8
    assert star["response_facts"].where("converted_comp_yearly IS NOT NULL").count() == 7
    dims = {t: [tuple(r) for r in star[t].orderBy(star[t].columns[0]).collect()]
            for t in ("country_dim", "employment_dim", "dev_type_dim")}
    assert dims["country_dim"] == [(1, "Chile"), (2, "Kenya"), (3, "NA"), (4, "Nepal")]
    assert [r[1] for r in dims["employment_dim"]] == ["Full-time", "NA", "Part-time", "Retired", "Student"]
    assert [r[1] for r in dims["dev_type_dim"]] == ["Backend", "Backend;Data", "Data", "Ghost", "NA"]
    audit, checks = L.load_report(spark, store.latest())
    a = audit.first()
    assert (a["records_read"], a["accepted"], a["skipped"]) == (12, 9, 3)
    assert {r["check_name"]: r["status"] for r in checks.collect()}["facts"] == "WARNING"


@pytest.mark.parametrize("name", list(EXPECTED))
def test_analysis_rows_in_order(spark, tiny_star, name):
    star, _ = tiny_star
    runs = {
        "salary_percentile": lambda: A.salary_percentile(star["response_facts"], star["country_dim"]),
        "top_technologies": lambda: A.top_technologies(star["response_facts"], star["country_dim"]),
        "compensation_rank": lambda: A.compensation_rank(star["response_facts"], star["country_dim"]),
        "desired_technologies": lambda: A.desired_technologies(star["response_facts"]),
        "compensation_comparison": lambda: A.compensation_comparison(
            star["response_facts"], star["country_dim"], star["dev_type_dim"]),
    }
    got = ["|".join(str(norm(v)) if not hasattr(v, "as_tuple") else format(v, "f") for v in r)
           for r in runs[name]().collect()]
    assert got == EXPECTED[name].splitlines()


def test_second_batch_keeps_ids_and_replaces_whole_rows(spark, tiny_star, tmp_path):
    star, store = tiny_star
    folder = tmp_path / "batch2"
    folder.mkdir()
    header = TINY_SURVEY.splitlines()[0]
    (folder / "b2.csv").write_text(header + "\n1,Benin,,,,,,\n11,Chile,Full-time,Backend,400,2,Go,Go\n")
    second = L.survey_etl(spark, store, current_csv=str(folder))
    facts = {r["response_id"]: r for r in second["response_facts"].collect()}
    assert len(facts) == 9
    countries = dict((r[1], r[0]) for r in second["country_dim"].collect())
    assert countries["Benin"] == 5 and countries["Chile"] == 1 and countries["Nepal"] == 4
    one = facts[1]
    assert one["country_id"] == 5
    assert all(one[c] is None for c in ("employment_id", "dev_type_id", "converted_comp_yearly",
                                        "years_of_experience", "language_worked_with"))
    again = L.survey_etl(spark, store, current_csv=str(folder), batch_id="repeat")
    assert sorted(map(tuple, again["response_facts"].collect())) == sorted(map(tuple, second["response_facts"].collect()))
