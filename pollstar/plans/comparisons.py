"""What a load changes in the answers that the star gives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pollstar.operators.ranking import top_k_per_group
from pollstar.plans.analyses import technology_counts_by_country
from pollstar.plans.loads import incremental_load
from pollstar.session import new_work_dir
from pollstar.sources import read_exports
from pollstar.sources.store import SnapshotStore
from pollstar.sources.tables import write_table


def ranking_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """Technologies among the ``k`` most used of a country in either star, with rank and mentions in both."""
    key, sides = ["country", "technology"], []
    for name, star in (("old", old), ("new", new)):
        counts = technology_counts_by_country(star["response_facts"], star["country_dim"], "language_worked_with", f"{name}_count")
        # One row per country and technology, read for the ranking and for the counts.
        counts = star["country_dim"].sparkSession.read.parquet(write_table(counts, new_work_dir(counts.sparkSession, "mentions")))
        top = top_k_per_group(counts, ["country"], f"{name}_count", "technology", k)
        sides.append(counts.join(top.select(*key, F.col("technology_rank").cast("bigint").alias(f"{name}_rank")), key, "left"))
    before, after = F.col("old_rank"), F.col("new_rank")
    change = (F.when(before.isNull(), "entered").when(after.isNull(), "left").when(after < before, "up")
              .when(after > before, "down").otherwise("same"))
    return (sides[0].join(sides[1], key, "full").where(before.isNotNull() | after.isNotNull())
            .select(*key, before, after, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("old_count", "new_count")],
                    change.alias("change")))


def run_ranking_changes_after_load(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Load both exports into the stored star and compare the five most-used technologies before and after."""
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "star"))
    store.seed(base_dir)
    old = store.tables()
    return ranking_changes(old, incremental_load(spark, *read_exports(spark, base_dir), store, "both-exports", keep_versions=False))
