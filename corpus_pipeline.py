"""From raw documents to a sharded training corpus.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with their columns; the last adds their shard.  A stage's result is
written to the shared folder before the next one reads it, so a lost executor
costs one stage's tasks, not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollstar.llm import decontamination, jaccard_join, mixing, quality, sharding
from pollstar.llm.stored import stored
from pollstar.sources.tables import read_table

SHARDS = 8


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that are more likely good than not, by a model of the ``labels`` table."""
    model = quality.train(docs, read_table(spark, base_dir, "labels"))
    return quality.score(docs, model, to="_quality").where("_quality >= 0.5").drop("_quality")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80 % of its five-word shingles."""
    groups = jaccard_join.similar_groups(docs, k=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the ``benchmark`` table."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(stored(found.where("contaminated").select("doc_id"), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take every source's documents as often as its target allows; a document may appear twice."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the shard of each document; shards hold nearly the same number of bytes."""
    return sharding.add_shard(docs, SHARDS)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
