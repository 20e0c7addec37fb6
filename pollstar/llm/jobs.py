"""Corpus jobs over a table folder: each reads its tables, applies one operator and returns a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollstar.llm import (decontamination, jaccard_join, language, licenses, mixing, negatives, passages, periodic, quality, repeated_strings,
                          secret_scan, sharding, topk)
from pollstar.sources.tables import read_table

#: Spans that every secret scan reports; the other kinds are checked tokens.
BASE_SECRETS = ("assign", "access", "hex")


def run_license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, sentences, licenses: the licences that each document states."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents"))


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by their id: their labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.5)."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~is_held_out(F.col("doc_id")))
    model = quality.train(docs, labels)
    return (quality.score(docs.select("doc_id", "text"), model)
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def run_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors."""
    vectors = topk.scaled_vectors(read_table(spark, base_dir, "embeddings"))
    return topk.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def _of(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts of plain credential forms, a hash of their spans, and all spans found."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents"))
    counts = [F.size(_of("spans", k)).cast("long").alias(f"n_{k}") for k in BASE_SECRETS]
    base = _of("spans", *BASE_SECRETS)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def run_benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, items found, and whether that contaminates it."""
    found = decontamination.find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def run_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its number of distinct four-word shingles and its group of 85 % similar documents."""
    return jaccard_join.similar_groups(read_table(spark, base_dir, "documents"), k=4, percent=85)


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes."""
    mixed = mixing.mix(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def run_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its shard of eight with nearly equal bytes, and its slot there."""
    placed = sharding.shard_slots(read_table(spark, base_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def run_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat earlier strings of 100 bytes, and a hash of the rest."""
    cut = repeated_strings.remove_repeated_strings(read_table(spark, base_dir, "documents"), 100)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def run_near_duplicate_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document also has, with 80 % of their shingles or more."""
    return passages.near_duplicate_passages(read_table(spark, base_dir, "documents"), words=50, similarity=0.8)


def run_language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score (0 to 1): the language of each document, learned from those not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~is_held_out(F.col("doc_id"))))
    return (language.predict(docs.select("doc_id", "text"), model, to="lang_pred")
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the one with the most periods, and hashes of all runs and of the text without their repetitions.

    Ties for the most periods go to the earlier start, then to the shorter
    period; a document without runs has nulls there.
    """
    found = periodic.find_periodic_runs(docs)
    # length / period compared without division, so equal shares are equal.
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("_most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "_most.start", "_most.length", "_most.period",
                    F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def hard_negative_report(table: DataFrame) -> DataFrame:
    """Every fiftieth vector's five nearest of its label, each with three vectors of other labels at 50 to 95 % of its score."""
    rows = topk.scaled_vectors(table.withColumn("row", F.struct("vec_id", "label")), vec_id="row")
    vectors = rows.select("vec_id.vec_id", "vec_id.label", "vector")
    return negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
