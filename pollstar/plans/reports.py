"""Reports over the stored star: table sizes, constraint checks, profiles,
technology statistics, salary summaries and layout.

Group statistics use map-side partial aggregation; medians and percent ranks
use pre-aggregated ``(group, value, ties)`` rows so a dominant country or
technology is not sorted row by row in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pollstar.functions import percent_of, rounded_mean, space_trimmed_items
from pollstar.operators.multivalue import count_item, holds_item
from pollstar.operators.quality import star_violations
from pollstar.operators.ranking import interpolated_quantiles, least_at_half
from pollstar.plans.analyses import SALARY, YEARS, salary_rows
from pollstar.schema import DIMENSIONS, FACT_COLUMNS, MIN_COUNTRIES, MIN_FACTS
from pollstar.session import new_work_dir
from pollstar.sources import read_star


# -- star sizes and checks -------------------------------------------------------------------

def table_counts(star: dict[str, DataFrame]) -> DataFrame:
    """Rows of each star table, and fact rows with a salary."""
    parts = []
    for name in ("country_dim", "employment_dim", "dev_type_dim"):
        parts.append(star[name].agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(None).cast("bigint").alias("with_salary")))
    parts.append(star["response_facts"].agg(F.count(F.lit(1)).alias("row_count"),
                                            F.count(SALARY).alias("with_salary"))
                 .select(F.lit("response_facts").alias("table_name"), "row_count", "with_salary"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_verification(star: dict[str, DataFrame], min_countries: int = MIN_COUNTRIES,
                      min_facts: int = MIN_FACTS) -> DataFrame:
    """Five checks: two PASS/WARNING thresholds and three informational sizes.

    Each table is counted once; the fact table's pass yields two checks.
    """
    def threshold(v, limit):
        return F.when(v > limit, F.lit("PASS")).otherwise(F.lit("WARNING"))

    def sized(table, name, limit=None):
        n = F.count(F.lit(1))
        status = F.lit("INFO") if limit is None else threshold(n, limit)
        return star[table].agg(F.lit(name).alias("check_name"), n.cast("bigint").alias("value"),
                               status.alias("status"))

    facts = star["response_facts"].agg(F.count(F.lit(1)).alias("n"), F.count(SALARY).alias("s"))
    fact_checks = facts.select(F.explode(F.array(
        F.struct(F.lit("facts").alias("check_name"), F.col("n").cast("bigint").alias("value"),
                 threshold(F.col("n"), min_facts).alias("status")),
        F.struct(F.lit("facts_with_salary").alias("check_name"), F.col("s").cast("bigint").alias("value"),
                 F.lit("INFO").alias("status")))).alias("c")).select("c.*")
    parts = [sized("country_dim", "countries", min_countries), fact_checks,
             sized("employment_dim", "employment_types"), sized("dev_type_dim", "developer_types")]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_star_constraints(star: dict[str, DataFrame]) -> DataFrame:
    return star_violations(star["country_dim"], star["employment_dim"], star["dev_type_dim"],
                           star["response_facts"])


def orphan_members(star: dict[str, DataFrame]) -> DataFrame:
    """Dimension members that no fact row refers to."""
    parts = []
    facts = star["response_facts"]
    for name, (_, table, id_col, label_col) in DIMENSIONS.items():
        used = facts.where(F.col(id_col).isNotNull()).select(id_col).distinct()
        parts.append(star[table].join(used, id_col, "left_anti")
                     .select(F.lit(name).alias("dimension"), F.col(id_col).alias("id"),
                             F.col(label_col).alias("label")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def profile_view(star: dict[str, DataFrame]) -> DataFrame:
    """Facts with their three labels; dangling ids give null labels and a flag."""
    out = star["response_facts"]
    dangling = F.lit(False)
    label_names = {"country": "country", "employment": "employment_type", "developer_type": "developer_type"}
    for name, (_, table, id_col, label_col) in DIMENSIONS.items():
        alias = f"_id_{name}"
        dim = star[table].select(F.col(id_col).alias(alias),
                                                   F.col(label_col).alias(label_names[name]))
        out = out.join(dim, out[id_col] == dim[alias], "left")
        dangling = dangling | (F.col(id_col).isNotNull() & F.col(alias).isNull())
    return out.select("response_id", "country", "employment_type", "developer_type",
                      *[c for c in FACT_COLUMNS if c not in ("response_id", "country_id",
                                                             "employment_id", "dev_type_id")],
                      dangling.alias("has_dangling_key"))


#: Fact rows that one file of the clustered table holds, on average, at most.
ROWS_PER_FILE = 5_000_000


def clustered_facts(facts: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Rewrite facts range-clustered on the three keys and compensation.

    The number of files follows the number of rows.  The respondent is the last
    range key, so rows alike in all others can still be divided.

    Range partitioning sorts the keys across files and ``sortWithinPartitions``
    within them, so Parquet min/max statistics let filters on these columns
    skip files and row groups.  Returns the rewritten table.
    """
    keys = ["country_id", "employment_id", "dev_type_id", SALARY]
    spark = facts.sparkSession
    n = files or max(8, -(-facts.count() // ROWS_PER_FILE))
    (facts.repartitionByRange(n, *keys, "response_id").sortWithinPartitions(*keys)
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


# -- technology statistics -------------------------------------------------------------------

def technology_usage_counts(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Mentions per (country, technology) in the worked-with and the wanted lists."""
    rows = facts.join(countries.select("country_id", "country"), "country_id")
    used = rows.select("country", F.explode(space_trimmed_items("language_worked_with")).alias("technology"),
                       F.lit(1).alias("u"), F.lit(0).alias("w"))
    wanted = rows.select("country", F.explode(space_trimmed_items("language_want_to_work_with")).alias("technology"),
                         F.lit(0).alias("u"), F.lit(1).alias("w"))
    return (used.unionByName(wanted).groupBy("country", "technology")
            .agg(F.sum("u").cast("bigint").alias("used_count"), F.sum("w").cast("bigint").alias("wanted_count")))


def cohort_respondents(facts: DataFrame, item: str = "Python") -> DataFrame:
    """Rows whose worked-with list holds ``item``, with how many items match."""
    return (facts.where(holds_item("language_worked_with", item))
            .select("response_id", count_item("language_worked_with", item).cast("int").alias("mentions"),
                    "language_want_to_work_with"))


def technology_adoption_gap(facts: DataFrame) -> DataFrame:
    """Per technology: rows using it, rows wanting it, both, and the gap."""
    lists = facts.select(F.array_distinct(F.coalesce(space_trimmed_items("language_worked_with"),
                                                     F.array().cast("array<string>"))).alias("u"),
                         F.array_distinct(F.coalesce(space_trimmed_items("language_want_to_work_with"),
                                                     F.array().cast("array<string>"))).alias("w"))
    per = lists.select(F.explode(F.array_union("u", "w")).alias("technology"), "u", "w").select(
        "technology", F.array_contains("u", F.col("technology")).alias("uses"),
        F.array_contains("w", F.col("technology")).alias("wants"))
    agg = per.groupBy("technology").agg(F.count_if("uses").alias("users"), F.count_if("wants").alias("wanters"),
                                        F.count_if(F.col("uses") & F.col("wants")).alias("retention"))
    return (agg.select("technology", "users", "wanters", (F.col("wanters") - F.col("users")).alias("gap"),
                       "retention")
            .orderBy(F.col("gap").desc(), "technology"))


def salary_by_technology(facts: DataFrame) -> DataFrame:
    """Salary count, exact mean, median, minimum and maximum per technology used."""
    rows = facts.where(F.col(SALARY).isNotNull() & F.col("language_worked_with").isNotNull())
    per = rows.select(F.explode(F.array_distinct(space_trimmed_items("language_worked_with"))).alias("technology"),
                      F.col(SALARY).alias("salary"))
    stats = per.groupBy("technology").agg(F.count(F.lit(1)).alias("respondents"), F.sum("salary").alias("t"),
                                          F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))
    median = least_at_half(per, ["technology"], "salary", "median_salary")
    return stats.join(median, "technology").select(
        "technology", "respondents", rounded_mean("t", "respondents").alias("mean_salary"), "median_salary",
        "min_salary", "max_salary")


# -- pairs of technologies -------------------------------------------------------------------

def technology_pair_cooccurrence(facts: DataFrame) -> DataFrame:
    """Rows holding both technologies of each unordered pair, and the pair's lift.

    A row's distinct items are paired one item at a time, each with those after
    it in code-point order; the counts are combined in every task before the
    shuffle, so it carries distinct pairs only.
    """
    rows = facts.where(F.col("language_worked_with").isNotNull()).select(
        F.array_sort(F.array_distinct(space_trimmed_items("language_worked_with"))).alias("items"))
    n_rows = rows.count()
    users = rows.select(F.explode("items").alias("technology")).groupBy("technology").agg(
        F.count(F.lit(1)).alias("users"))
    firsts = rows.select(F.posexplode("items").alias("at", "tech_a"), "items")
    counts = (firsts.select("tech_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("tech_b"))
              .groupBy("tech_a", "tech_b").agg(F.count(F.lit(1)).alias("together")))
    return (counts.join(users.select(F.col("technology").alias("tech_a"), F.col("users").alias("ua")), "tech_a")
            .join(users.select(F.col("technology").alias("tech_b"), F.col("users").alias("ub")), "tech_b")
            .select("tech_a", "tech_b", "together",
                    (F.col("together").cast("double") * F.lit(float(n_rows))
                     / (F.col("ua").cast("double") * F.col("ub").cast("double"))).alias("lift")))


# -- salary summaries ------------------------------------------------------------------------

def country_salary_summary(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country: rows, rows with salary, and salary min, median, mean, max."""
    rows = facts.join(countries.select("country_id", "country"), "country_id")
    stats = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("respondents"), F.count(SALARY).alias("with_salary"),
        F.min(SALARY).alias("min_salary"), F.max(SALARY).alias("max_salary"), F.sum(SALARY).alias("t"))
    median = least_at_half(rows.where(F.col(SALARY).isNotNull()).select("country", F.col(SALARY).alias("s")),
                           ["country"], "s", "median_salary")
    return stats.join(median, "country", "left").select(
        "country", "respondents", "with_salary", "min_salary", "median_salary",
        F.when(F.col("with_salary") > 0, rounded_mean("t", "with_salary")).alias("mean_salary"), "max_salary")


def experience_salary_curve(facts: DataFrame) -> DataFrame:
    """Per distinct years value: rows, exact mean and median salary."""
    rows = facts.where(F.col(SALARY).isNotNull() & F.col(YEARS).isNotNull()).select(
        YEARS, F.col(SALARY).alias("salary"))
    stats = rows.groupBy(YEARS).agg(F.count(F.lit(1)).alias("respondents"), F.sum("salary").alias("t"))
    median = least_at_half(rows, [YEARS], "salary", "median_salary")
    return (stats.join(median, YEARS)
            .select(YEARS, "respondents", rounded_mean("t", "respondents").alias("mean_salary"), "median_salary")
            .orderBy(YEARS))


def remote_work_share(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Share of each remote-work answer among a country's answers."""
    rows = (facts.where(F.col("remote_work").isNotNull())
            .join(countries.select("country_id", "country"), "country_id"))
    counts = rows.groupBy("country", "remote_work").agg(F.count(F.lit(1)).alias("responses"))
    w = Window.partitionBy("country")
    return counts.select("country", "remote_work", "responses",
                         percent_of("responses", F.sum("responses").over(w)).alias("share"))


def compensation_outliers(facts: DataFrame, countries: DataFrame, k: float = 3.0) -> DataFrame:
    """Salaries beyond ``k`` interquartile ranges from their country's quartiles.

    Quartiles are exact and interpolate linearly between neighbouring rows.
    """
    rows = salary_rows(facts, countries)
    q = interpolated_quantiles(rows, ["country"], "salary", {"q1": 0.25, "q3": 0.75})
    reach = k * (F.col("q3") - F.col("q1"))
    fences = q.select("country", (F.col("q1") - reach).alias("lower_fence"), (F.col("q3") + reach).alias("upper_fence"))
    s = F.col("salary").cast("double")
    return (rows.join(fences, "country")
            .where((s < F.col("lower_fence")) | (s > F.col("upper_fence")))
            .select("response_id", "country", "salary", "lower_fence", "upper_fence",
                    F.when(s < F.col("lower_fence"), F.lit("low")).otherwise(F.lit("high")).alias("side")))


def salary_experience_fit(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country, least-squares line of salary on years, with R squared.

    Built-in moment aggregates (covariance, variance, correlation) merge
    partial results, so the fit is one map-side aggregated pass.
    """
    rows = salary_rows(facts, countries, [YEARS]).where(F.col(YEARS).isNotNull()).select(
        "country", F.col(YEARS).cast("double").alias("x"), F.col("salary").cast("double").alias("y"))
    agg = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"), F.var_pop("y").alias("vy"),
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    fits = F.col("x0") != F.col("x1")
    slope = F.when(fits, F.col("cxy") / F.col("vx"))
    return agg.select("country", "n", slope.alias("slope"),
                      F.when(fits, F.col("my") - slope * F.col("mx")).alias("intercept"),
                      F.when(fits & (F.col("y0") != F.col("y1")),
                             F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"))


# -- runners ---------------------------------------------------------------------------------

def run_table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_counts(read_star(spark, base_dir))


def run_load_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_verification(read_star(spark, base_dir))


def run_check_star_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_star_constraints(read_star(spark, base_dir))


def run_orphan_dimension_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_members(read_star(spark, base_dir))


def run_response_profile_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_view(read_star(spark, base_dir))


def run_fact_layout(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    return clustered_facts(read_star(spark, base_dir)["response_facts"], path or new_work_dir(spark, "facts"))


def run_technology_usage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return technology_usage_counts(s["response_facts"], s["country_dim"])


def run_cohort_respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_respondents(read_star(spark, base_dir)["response_facts"])


def run_technology_adoption_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return technology_adoption_gap(read_star(spark, base_dir)["response_facts"])


def run_technology_pair_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return technology_pair_cooccurrence(read_star(spark, base_dir)["response_facts"])


def run_salary_by_technology(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_by_technology(read_star(spark, base_dir)["response_facts"])


def run_country_salary_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return country_salary_summary(s["response_facts"], s["country_dim"])


def run_experience_salary_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return experience_salary_curve(read_star(spark, base_dir)["response_facts"])


def run_remote_work_share_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return remote_work_share(s["response_facts"], s["country_dim"])


def run_compensation_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return compensation_outliers(s["response_facts"], s["country_dim"])


def run_salary_experience_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_star(spark, base_dir)
    return salary_experience_fit(s["response_facts"], s["country_dim"])
