import os

import pytest

from pollstar.plans import analyses as A
from pollstar.plans import reports as R
from tests.helpers import assert_same_rows

SQL_DIR = os.path.dirname(A.__file__)

CASES = ["salary_percentile", "top_technologies", "compensation_rank", "desired_technologies",
         "compensation_comparison", "wanted_technologies_by_country",
         "desired_technologies_full_ranking", "top_technologies_global",
         "compensation_rank_within_country", "salary_percentile_by_dev_type",
         "peer_comparison_by_experience"]


def _sql(name):
    with open(os.path.join(SQL_DIR, name + ".sql")) as fh:
        return fh.read()


REPORT_CASES = ["technology_usage_counts", "country_salary_summary", "experience_salary_curve",
                "remote_work_share_by_country", "technology_adoption_gap", "table_counts",
                "orphan_dimension_members", "cohort_respondents"]


@pytest.mark.parametrize("name", REPORT_CASES)
def test_reports_match_sql(spark, sf_dir, name):
    df = getattr(R, "run_" + name)(spark, sf_dir)
    assert_same_rows(df, sf_dir, _sql(name))


def test_positions_equal_a_plain_window_on_skewed_groups(spark, sf_dir):
    """One country holds half of all rows and so spans several value ranges."""
    from pyspark.sql import Window, functions as F
    from pollstar.operators.ranking import value_positions
    facts = (spark.read.parquet(os.path.join(sf_dir, "response_facts.parquet"))
             .select("country_id", F.col("converted_comp_yearly").alias("pay")).where("country_id is not null and pay is not null"))
    facts = facts.unionByName(facts.withColumn("country_id", F.lit(1)))
    for desc in (False, True):
        order = F.col("pay").desc() if desc else F.col("pay").asc()
        group = Window.partitionBy("country_id")
        plain = (facts.select("country_id", "pay", F.count("*").over(Window.partitionBy("country_id", "pay")).alias("ties"),
                              (F.rank().over(group.orderBy(order)) - 1).alias("before"), F.count("*").over(group).alias("group_n"))
                 .distinct())
        found = value_positions(facts, ["country_id"], "pay", desc)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))
