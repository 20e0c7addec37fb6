"""Respondent segments from the technologies people use and want.

Each fact row becomes a binary vector over ``use:<item>`` and ``want:<item>``
terms (Spark ML ``CountVectorizer``), and k-means groups the vectors.  The
report describes each segment by its size and its most frequent terms.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pollstar.functions import space_trimmed_items
from pollstar.sources import read_star



def _empty():
    return F.array().cast("array<string>")


def technology_terms(facts: DataFrame) -> DataFrame:
    used = F.transform(F.coalesce(space_trimmed_items("language_worked_with"), _empty()),
                       lambda x: F.concat(F.lit("use:"), x))
    wanted = F.transform(F.coalesce(space_trimmed_items("language_want_to_work_with"), _empty()),
                         lambda x: F.concat(F.lit("want:"), x))
    return facts.select("response_id", F.array_distinct(F.concat(used, wanted)).alias("terms"))


def assign_segments(facts: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20,
                    with_distance: bool = False) -> DataFrame:
    """``response_id, segment, terms`` (and ``distance`` to the segment centre) for every fact row."""
    terms = technology_terms(facts)
    distinct_terms = terms.select(F.explode("terms")).distinct().count()
    cv = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=1.0,
                         vocabSize=max(distinct_terms, 1)).fit(terms)
    vectors = cv.transform(terms)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment").fit(vectors)
    assigned = model.transform(vectors)
    if not with_distance:
        return assigned.select("response_id", "segment", "terms")
    # k centres, one row each: joined to the rows by segment.
    centres = facts.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "segment int, centre array<double>")
    diff = F.zip_with(vector_to_array("features"), "centre", lambda x, c: (x - c) * (x - c))
    return (assigned.join(F.broadcast(centres), "segment")
            .select("response_id", "segment", "terms",
                    F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)).alias("distance")))


def segment_profiles(assigned: DataFrame, top: int = 5) -> DataFrame:
    """Per segment: respondents, share of all rows and its most frequent terms."""
    sizes = assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("respondents"))
    total = F.sum("respondents").over(Window.partitionBy())
    term_counts = (assigned.select("segment", F.explode("terms").alias("term"))
                   .groupBy("segment", "term").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("segment", F.split("term", ":")[0]).orderBy(F.col("n").desc(), "term")
    ranked = term_counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
    tops = ranked.groupBy("segment").agg(
        F.sort_array(F.collect_list(F.when(F.col("term").startswith("use:"),
                                           F.struct((-F.col("n")).alias("o"), F.regexp_replace("term", "^use:", "").alias("t")))))
        .alias("u"),
        F.sort_array(F.collect_list(F.when(F.col("term").startswith("want:"),
                                           F.struct((-F.col("n")).alias("o"), F.regexp_replace("term", "^want:", "").alias("t")))))
        .alias("w"))
    return (sizes.join(tops, "segment", "left")
            .select(F.col("segment").cast("int"), "respondents",
                    F.round(F.lit(100.0) * F.col("respondents") / total, 2).alias("share"),
                    F.transform("u", lambda s: s["t"]).alias("top_used"),
                    F.transform("w", lambda s: s["t"]).alias("top_wanted"))
            .orderBy(F.col("respondents").desc(), "segment"))


def run_segment_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each respondent's segment and distance to the segment centre."""
    facts = read_star(spark, base_dir)["response_facts"]
    return assign_segments(facts, with_distance=True).select("response_id", "segment", "distance")


def run_respondent_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_profiles(assign_segments(read_star(spark, base_dir)["response_facts"]))
