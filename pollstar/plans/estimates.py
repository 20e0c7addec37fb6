"""Estimates of yearly pay from a respondent's profile.

Pay is fitted on a logarithmic scale by ridge regression over the country, the
developer type, the years of experience and the technologies used.  Respondents are
dealt into folds, and a fold is estimated from the others only, so nobody's own
pay has a part in their estimate.
"""

from __future__ import annotations

import logging
import math

from pyspark import StorageLevel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from pollstar.functions import space_trimmed_items
from pollstar.sources import read_star

FOLDS = 3
#: Numbers that profile terms are hashed to; one pass then fits the model exactly.
WIDTH = 2048

log = logging.getLogger(__name__)


def _profiles(facts: DataFrame) -> DataFrame:
    """Facts with a term per country, developer type, year of experience and technology, as a sparse vector."""
    def term(name: str, value) -> F.Column:
        return F.concat(F.lit(name), F.coalesce(value.cast("string"), F.lit("none")))

    used = F.transform(F.coalesce(space_trimmed_items("language_worked_with"), F.array().cast("array<string>")), lambda t: F.concat(F.lit("uses "), t))
    years = F.least(F.floor("years_of_experience"), F.lit(50))
    terms = F.array_distinct(F.concat(F.array(term("country ", F.col("country_id")), term("type ", F.col("dev_type_id")), term("years ", years)), used))
    rows = facts.select("response_id", F.col("converted_comp_yearly").alias("salary"), terms.alias("terms"),
                        F.pmod(F.xxhash64("response_id"), F.lit(FOLDS)).alias("fold"))
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=WIDTH, binary=True).transform(rows).drop("terms")


def salary_estimates(facts: DataFrame) -> DataFrame:
    """response_id, salary (null if not stated) and estimate for every fact row.

    Pay outside the middle 98 % of the others counts as its nearest end.
    Where no other fold states any pay, the estimate is 0.
    """
    rows = _profiles(facts).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for fold in range(FOLDS):
        own, others = rows.where(F.col("fold") == fold), rows.where((F.col("fold") != fold) & F.col("salary").isNotNull())
        bounds = others.select(F.col("salary").cast("double")).approxQuantile("salary", [0.01, 0.99], 0.001)
        if not bounds:
            parts.append(own.select("response_id", "salary", F.lit(0.0).alias("estimate")))
            continue
        low, high = max(bounds[0], 1.0), max(bounds[1], 1.0)
        target = F.log(F.least(F.greatest(F.col("salary").cast("double"), F.lit(low)), F.lit(high)))
        fitted = LinearRegression(labelCol="target", solver="normal", regParam=0.01).fit(others.withColumn("target", target))
        bounded = F.greatest(F.least(F.col("prediction"), F.lit(math.log(high))), F.lit(math.log(low)))
        parts.append(fitted.transform(own).select("response_id", "salary", F.exp(bounded).alias("estimate")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """rows with a stated salary, and the mean absolute error of the estimates and of the overall median."""
    stated = estimates.where("salary is not null").withColumn("salary", F.col("salary").cast("double"))
    median = stated.approxQuantile("salary", [0.5], 0.0001)
    return stated.agg(F.count("*").alias("salaries"), F.avg(F.abs(F.col("estimate") - F.col("salary"))).alias("estimate_error"),
                      F.avg(F.abs(F.lit(median[0] if median else None).cast("double") - F.col("salary"))).alias("median_error"))


def run_salary_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate every stored fact's pay and log how far the estimates are off, beside the overall median."""
    estimates = salary_estimates(read_star(spark, base_dir)["response_facts"])
    log.info("mean absolute errors: %s", estimate_errors(estimates).first().asDict())
    return estimates
