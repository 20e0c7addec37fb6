"""What a stream counts does not depend on how many files a micro-batch takes, nor its cost on the shuffle partitions."""

import datetime as dt
import os

from pollstar.streaming import ingest


def test_lateness_goes_by_file_within_a_micro_batch(spark, scratch):
    days = {"a.csv": (20, 2), "b.csv": (5, 14), "c.csv": (25, 12), "d.csv": (17, 19)}  # of submission, two records a file
    names = ingest.CURRENT_SCHEMA.names
    for i, (file, submitted) in enumerate(days.items()):
        rows = [{"source_file": file, "line_no": n, "exported_at": dt.datetime(2024, 2, 1 + i), "submitted_at": dt.datetime(2024, 1, day, 12),
                 "Country": "Chile"} for n, day in enumerate(submitted)]
        (spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ingest.CURRENT_SCHEMA).coalesce(1)
         .write.parquet(f"{scratch}/land/{file}"))
    stream = ingest.export_stream(spark, f"{scratch}/land/*", None, files_per_trigger=len(days))
    counts = ingest.streaming_daily_submissions(spark, stream, f"{scratch}/out", f"{scratch}/checkpoint")
    # The limit is none before the first file, then 13, 13 and 18 January.
    assert {r["submit_date"].day: r["responses"] for r in counts.collect()} == {20: 1, 2: 1, 14: 1, 25: 1, 19: 1}


def test_state_has_no_more_partitions_than_tasks_can_run_at_once(spark, scratch):
    names = ingest.CURRENT_SCHEMA.names
    record = {"source_file": "a.csv", "line_no": 1, "exported_at": dt.datetime(2024, 2, 1), "Country": "Chile"}  # has no id
    for delivery in ("first", "again"):
        spark.createDataFrame([tuple(record.get(c) for c in names)], ingest.CURRENT_SCHEMA).write.parquet(f"{scratch}/land/{delivery}")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        found = ingest.streaming_quarantine(spark, ingest.export_stream(spark, f"{scratch}/land/*", None), f"{scratch}/out", f"{scratch}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        assert found.count() == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in os.listdir(f"{scratch}/checkpoint/state/0") if p.isdigit()]
    assert len(partitions) == spark.sparkContext.defaultParallelism
