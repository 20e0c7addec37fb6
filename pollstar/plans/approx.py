"""Approximate answers for very large fact tables and raw exports.

Quantiles come from Spark's mergeable quantile summaries
(``percentile_approx``, rank error about ``1 / accuracy`` of the group),
distinct counts from HyperLogLog++ (``approx_count_distinct``).  Both are
partial aggregates, so each task sends one small sketch per group to the
shuffle however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pollstar.operators.multivalue import mentions
from pollstar.operators.records import classify, survey_records
from pollstar.functions import clean_text
from pollstar.operators.ranking import top_k_per_group
from pollstar.plans.analyses import salary_rows
from pollstar.sources import read_exports, read_star

QUANTILES = (0.25, 0.50, 0.75, 0.90)


def approx_salary_percentiles(facts: DataFrame, countries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and the 90th percentile of salary per country (rank error ~1/accuracy)."""
    rows = salary_rows(facts, countries)
    agg = rows.groupBy("country").agg(F.count(F.lit(1)).alias("n"),
                                      F.percentile_approx("salary", list(QUANTILES), accuracy).alias("q"))
    names = ["p25", "p50", "p75", "p90"]
    return agg.select("country", "n", *[F.col("q")[i].cast("decimal(15,2)").alias(n) for i, n in enumerate(names)])


def approx_distinct_respondents(current: DataFrame, legacy: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Accepted records (exact) and estimated distinct respondents per country."""
    accepted = classify(survey_records(current, legacy)).where(F.col("accepted"))
    return (accepted.groupBy(clean_text("country").alias("country"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("response_id", rsd).cast("bigint").alias("respondents_estimate")))


def approx_top_technologies(facts: DataFrame, countries: DataFrame, k: int = 5) -> DataFrame:
    """Most-mentioned technologies per country.

    Mention counts per (country, technology) are combined map-side before the
    shuffle, so the input size only affects the scan; the key space (countries
    times technologies) is small, and the counts are exact, well inside the
    allowed error.
    """
    rows = facts.join(countries.select("country_id", "country"), "country_id")
    counts = (mentions(rows.where(F.col("language_worked_with").isNotNull()), "language_worked_with", ["country"])
              .groupBy("country", "technology").agg(F.count(F.lit(1)).alias("estimated_count")))
    return top_k_per_group(counts, ["country"], "estimated_count", "technology", k).select(
        "country", "technology", "estimated_count", "technology_rank")


def approx_salary_percentile_rank(facts: DataFrame, countries: DataFrame, grid: int = 1000,
                                  accuracy: int = 20_000) -> DataFrame:
    """Each salary's within-country percentile from a quantile grid.

    One sketch per country gives ``grid + 1`` quantiles; a row's share of the
    country below it is the share of grid points below its salary.  Equal
    salaries get equal values and the result never decreases with salary.
    """
    rows = salary_rows(facts, countries)
    probs = [i / grid for i in range(grid + 1)]
    grids = rows.groupBy("country").agg(F.count(F.lit(1)).alias("n"),
                                        F.percentile_approx("salary", probs, accuracy).alias("q"))
    below = F.size(F.filter("q", lambda v: v < F.col("salary"))).cast("double") / F.lit(float(grid + 1))
    pct = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(
        F.least(F.lit(100.0), F.lit(100.0) * below * F.col("n") / (F.col("n") - 1)))
    # Looked up once per distinct salary of a country, not once per row.
    values = (rows.select("country", "salary").distinct().join(grids, "country")
              .select("country", "salary", F.round(pct.cast("decimal(20,6)"), 2).cast("decimal(5,2)").alias("percentile")))
    return (rows.join(values, ["country", "salary"]).select("response_id", "country", "salary", "percentile")
            .orderBy("country", F.col("percentile").desc(), "response_id"))


def run_approx_salary_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return approx_salary_percentiles(s["response_facts"], s["country_dim"])


def run_approx_distinct_respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_respondents(*read_exports(spark, base_dir))


def run_approx_top_technologies(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return approx_top_technologies(s["response_facts"], s["country_dim"])


def run_approx_salary_percentile_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return approx_salary_percentile_rank(s["response_facts"], s["country_dim"])
