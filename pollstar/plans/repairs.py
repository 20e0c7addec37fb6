"""Repairing a stored star whose facts break the star's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pollstar.operators.quality import star_violations
from pollstar.plans.loads import ids_in_use
from pollstar.schema import DIMENSIONS, FACT_COLUMNS, MAX_CHARS
from pollstar.session import new_work_dir
from pollstar.sources.store import SnapshotStore

DANGLING_COUNTRY, TOO_LONG, CONFLICTING_ID = "dangling_country", "too_long", "conflicting_id"


def judged_facts(facts: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Facts with ``reason``, why a row can't stay (null: it can), and optional keys without a member set to null.

    Rows of one respondent that differ in any column conflict, and nothing
    tells which is right; rows that are equal in all columns don't.
    """
    row = F.struct(*FACT_COLUMNS)
    # Equal rows have the same least and greatest row; both are found before the shuffle.
    conflicts = (facts.groupBy("response_id").agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
                 .where(~F.col("least").eqNullSafe(F.col("greatest"))).select("response_id", F.lit(True).alias("_conflict")))
    out = facts.join(conflicts, "response_id", "left")
    for name, (_, table, id_col, _) in DIMENSIONS.items():
        members = star[table].select(F.col(id_col), F.lit(True).alias(f"_has_{name}"))
        out = out.join(members, id_col, "left")
    too_long = F.lit(False)
    for column in (c for c in FACT_COLUMNS if c in MAX_CHARS):
        too_long = too_long | F.coalesce(F.length(column) > MAX_CHARS[column], F.lit(False))
    reason = (F.when(F.col("_has_country").isNull(), DANGLING_COUNTRY).when(too_long, TOO_LONG).when(F.col("_conflict"), CONFLICTING_ID))
    optional = {DIMENSIONS[name][2]: F.col(f"_has_{name}") for name in DIMENSIONS if name != "country"}
    return out.select(reason.alias("reason"), *[F.when(optional[c], F.col(c)).alias(c) if c in optional else F.col(c) for c in facts.columns],
                      *[F.col(c).alias(f"stored_{c}") for c in optional])


def repair_star(spark: SparkSession, store: SnapshotStore) -> dict[str, DataFrame]:
    """Commit the newest star with facts that meet all its rules.

    Rows that can't be mended go to the quarantine table beside the new facts,
    as they were stored, with the first reason that applies.  Repairing again changes nothing.
    """
    base = store.latest()
    star, version = store.read(base), base["version"] + 1
    path, buckets = store.attempt_path("f", version), base["buckets"] or store.buckets
    judged = judged_facts(store.facts(base), star)
    as_stored = [F.col(f"stored_{c}").alias(c) if f"stored_{c}" in judged.columns else F.col(c) for c in FACT_COLUMNS]
    judged.where("reason is not null").select("reason", *as_stored).write.parquet(f"{path}/quarantine.parquet")
    store.write_facts(judged.where("reason is null").dropDuplicates(["response_id"]), path, buckets)
    repaired = store.facts({"facts_path": path, "buckets": buckets}).select(*FACT_COLUMNS)
    left = star_violations(star["country_dim"], star["employment_dim"], star["dev_type_dim"], repaired)
    broken = left.where("table_name = 'response_facts'").limit(3).collect()
    if broken:
        raise RuntimeError(f"facts still break the star's rules, nothing was committed: {broken}")
    store.commit(version, f"repair:{version}", base["path"], path, buckets, ids_in_use(store, base))
    return store.read(store.latest())


def quarantine(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """The rows that the newest repair set aside, with their reason."""
    last = [c for c in store.commits() if c["batch_id"].startswith("repair:")][-1]
    return spark.read.parquet(f"{last['facts_path']}/quarantine.parquet")


def run_stored_star_repair(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "star"))
    store.seed(base_dir)
    return repair_star(spark, store)["response_facts"]
