"""Analyses over the stored star schema.

The five core questions: salary percentile within a country, the most-used
technologies per country, pay rank among equal experience, the technologies
most wanted by a cohort, and pay against the peer mean; plus their variants.
Dimension joins broadcast the (size-checked) dimension; ranks and means are
computed on map-side aggregated rows so a dominant country does not land in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pollstar.functions import exact_mean, percent_of, percentile_from_rank, round_half_away
from pollstar.operators.multivalue import cohort, mentions, space_trimmed_items
from pollstar.operators.ranking import (group_totals, rank_all, top_k_global, top_k_per_group,
                                        with_positions)
from pollstar.sources import read_star

SALARY = "converted_comp_yearly"
YEARS = "years_of_experience"


def _countries(countries: DataFrame) -> DataFrame:
    return countries.select("country_id", "country")


def _dev_types(dev_types: DataFrame) -> DataFrame:
    return dev_types.select("dev_type_id", F.col("developer_type").alias("dev_type"))


def salary_rows(facts: DataFrame, countries: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Facts with a salary and a known country, as ``response_id, country, salary``."""
    return (facts.where(F.col(SALARY).isNotNull())
            .join(_countries(countries), "country_id")
            .select("response_id", "country", F.col(SALARY).alias("salary"), *extra))


def salary_percentile(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Each salary's percent rank within its country, 0 (lowest) to 100."""
    rows = salary_rows(facts, countries)
    ranked = with_positions(rows, ["country"], "salary")
    return (ranked.select("response_id", "country", "salary",
                          percentile_from_rank("before", "group_n").alias("percentile"))
            .orderBy("country", F.col("percentile").desc(), "response_id"))


def salary_percentile_by_dev_type(facts: DataFrame, countries: DataFrame, dev_types: DataFrame) -> DataFrame:
    """Percent rank of each salary within its (country, developer type)."""
    rows = salary_rows(facts, countries, ["dev_type_id"]).join(_dev_types(dev_types), "dev_type_id")
    ranked = with_positions(rows, ["country", "dev_type"], "salary")
    return (ranked.select("response_id", "country", "dev_type", "salary",
                          percentile_from_rank("before", "group_n").alias("percentile"))
            .orderBy("country", "dev_type", F.col("percentile").desc(), "response_id"))


def compensation_rank(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank of each salary, highest first, among rows with equal years (gaps after ties)."""
    rows = salary_rows(facts, countries, [YEARS]).where(F.col(YEARS).isNotNull())
    ranked = with_positions(rows, [YEARS], "salary", descending=True)
    return (ranked.select("response_id", "country", YEARS, "salary",
                          (F.col("before") + 1).cast("bigint").alias("compensation_rank"))
            .orderBy(YEARS, "compensation_rank", "response_id"))


def compensation_rank_within_country(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Salary rank within (country, years), highest first, with the group size."""
    rows = salary_rows(facts, countries, [YEARS]).where(F.col(YEARS).isNotNull())
    ranked = with_positions(rows, ["country", YEARS], "salary", descending=True)
    return (ranked.select("response_id", "country", YEARS, "salary",
                          (F.col("before") + 1).cast("bigint").alias("compensation_rank"),
                          F.col("group_n").alias("group_size"))
            .orderBy("country", YEARS, "compensation_rank", "response_id"))


def _peer_columns(total: str = "peer_sum", n: str = "peers"):
    mean = exact_mean(total, n)
    return (round_half_away(mean, 2).cast("decimal(15,2)").alias("average_peer_salary"),
            round_half_away(F.col("salary") - mean, 2).cast("decimal(16,2)")
            .alias("difference_from_peer_average"))


def compensation_comparison(facts: DataFrame, countries: DataFrame, dev_types: DataFrame) -> DataFrame:
    """Each salary against the exact mean of its (country, developer type) peers."""
    rows = salary_rows(facts, countries, ["dev_type_id"]).join(_dev_types(dev_types), "dev_type_id")
    peers = group_totals(rows, ["country", "dev_type"], "salary")
    return (peers.select("response_id", "country", "dev_type", "salary", *_peer_columns())
            .orderBy("country", "dev_type", F.col("salary").desc(), "response_id"))


def peer_comparison_by_experience(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Each salary against the exact mean of its (country, years) peers."""
    rows = salary_rows(facts, countries, [YEARS]).where(F.col(YEARS).isNotNull())
    peers = group_totals(rows, ["country", YEARS], "salary")
    return peers.select("response_id", "country", YEARS, "salary", "peers", *_peer_columns())


def technology_counts_by_country(facts: DataFrame, countries: DataFrame, list_col: str,
                                 count_name: str) -> DataFrame:
    """Mentions per (country, technology) of one list column."""
    rows = facts.where(F.col(list_col).isNotNull()).join(_countries(countries), "country_id")
    return (mentions(rows, list_col, ["country"])
            .groupBy("country", "technology").agg(F.count(F.lit(1)).alias(count_name)))


def top_technologies(facts: DataFrame, countries: DataFrame, k: int = 5,
                     list_col: str = "language_worked_with", count_name: str = "usage_count",
                     collation: str | None = None) -> DataFrame:
    """The ``k`` most-mentioned technologies per country (ties broken by name)."""
    counts = technology_counts_by_country(facts, countries, list_col, count_name)
    top = top_k_per_group(counts, ["country"], count_name, "technology", k, collation=collation)
    return (top.select("country", "technology", F.col(count_name).cast("bigint"), "technology_rank")
            .orderBy("country", "technology_rank"))


def wanted_technologies_by_country(facts: DataFrame, countries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-wanted technologies per country."""
    return top_technologies(facts, countries, k, "language_want_to_work_with", "desired_count")


def desired_counts(facts: DataFrame, item: str = "Python") -> DataFrame:
    """Mentions in the want lists of the rows whose worked-with list holds ``item``."""
    rows = cohort(facts, "language_worked_with", item)
    return (mentions(rows, "language_want_to_work_with", [])
            .groupBy("technology").agg(F.count(F.lit(1)).alias("desired_count")))


def desired_technologies(facts: DataFrame, item: str = "Python", k: int = 3,
                         collation: str | None = None) -> DataFrame:
    """The ``k`` technologies most wanted by users of ``item``."""
    top = top_k_global(desired_counts(facts, item), "desired_count", "technology", k, collation=collation)
    return top.select("technology", "desired_count", "technology_rank").orderBy("technology_rank")


def desired_technologies_full_ranking(facts: DataFrame, item: str = "Python") -> DataFrame:
    """Every technology wanted by users of ``item``, ranked, with the cohort size."""
    cohort_size = cohort(facts, "language_worked_with", item).count()
    ranked = rank_all(desired_counts(facts, item), "desired_count", "technology")
    return (ranked.select("technology", "desired_count", "technology_rank",
                          F.lit(cohort_size).cast("bigint").alias("cohort_size"))
            .orderBy("technology_rank"))


def top_technologies_global(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-mentioned technologies overall, with their share of respondents."""
    rows = facts.where(F.col("language_worked_with").isNotNull())
    n_rows = rows.count()
    items = rows.select(space_trimmed_items("language_worked_with").alias("items"))
    per_row = items.select(F.explode(F.array_distinct("items")).alias("technology"), "items")
    per_row = per_row.select("technology",
                             F.size(F.filter("items", lambda x: x == F.col("technology"))).alias("m"))
    counts = per_row.groupBy("technology").agg(F.sum("m").cast("bigint").alias("usage_count"),
                                               F.count(F.lit(1)).alias("users"))
    top = top_k_global(counts, "usage_count", "technology", k)
    return (top.select("technology", "usage_count", "users",
                       percent_of("users", F.lit(n_rows)).alias("share"), "technology_rank")
            .orderBy("technology_rank"))


# -- runners: (session, folder of tables) -> DataFrame --------------------------------------

def run_salary_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return salary_percentile(s["response_facts"], s["country_dim"])


def run_top_technologies(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return top_technologies(s["response_facts"], s["country_dim"])


def run_compensation_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return compensation_rank(s["response_facts"], s["country_dim"])


def run_desired_technologies(spark: SparkSession, base_dir: str) -> DataFrame:
    return desired_technologies(read_star(spark, base_dir)["response_facts"])


def run_compensation_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return compensation_comparison(s["response_facts"], s["country_dim"], s["dev_type_dim"])


def run_wanted_technologies_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return wanted_technologies_by_country(s["response_facts"], s["country_dim"])


def run_desired_technologies_full_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return desired_technologies_full_ranking(read_star(spark, base_dir)["response_facts"])


def run_top_technologies_global(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_technologies_global(read_star(spark, base_dir)["response_facts"])


def run_compensation_rank_within_country(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return compensation_rank_within_country(s["response_facts"], s["country_dim"])


def run_salary_percentile_by_dev_type(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return salary_percentile_by_dev_type(s["response_facts"], s["country_dim"], s["dev_type_dim"])


def run_peer_comparison_by_experience(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return peer_comparison_by_experience(s["response_facts"], s["country_dim"])


ANALYSES = {
    "salary_percentile": run_salary_percentile,
    "top_technologies": run_top_technologies,
    "compensation_rank": run_compensation_rank,
    "desired_technologies": run_desired_technologies,
    "compensation_comparison": run_compensation_comparison,
}
