"""Quality, top-k search, mixing and shards on small made-up data."""

import random

import numpy as np
from pyspark.sql import functions as F

from pollstar.llm import mixing, quality, sharding, topk
from tests.llm.corpora import COLUMNS, frame, odd_rows, sentence


def test_quality_on_held_out_documents(spark):
    rng = random.Random(5)
    good = [(i, sentence(rng, rng.randint(20, 200)), "") for i in range(400)]
    poor = [(i, " ".join([rng.choice(["BUY!!", "$$$", "win"])] * rng.randint(20, 200)), "") for i in range(400, 500)]
    docs = frame(spark, good + poor + [(900, None, ""), (901, "", "")])
    labels = spark.createDataFrame([(i, int(i < 400)) for i, _, _ in good + poor if i % 2] + [(902, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    right = [(scored[i] >= 0.5) == (i < 400) for i in range(0, 500, 2)]
    assert np.mean(right) > 0.95 and 0 <= scored[900] == scored[901] <= 1


def test_quality_without_labels_or_documents(spark):
    empty = spark.createDataFrame([], COLUMNS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train(empty, labels)
    assert quality.score(empty, model).count() == 0
    assert {r.score for r in quality.score(frame(spark, odd_rows()[:5]), model).collect()} == {0.5}


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_AT_ONCE", 300)
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 12)).round(1))]  # many ties
    rows += [(1000 + i, rows[3][1]) for i in range(9)] + [(2000, [0.0] * 12), (2001, [1e4] * 12)]
    odd = [(3000, None), (3001, [1.0, None]), (3002, [float("nan")]), (3003, [float("inf")])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = topk.scaled_vectors(table)
    ids, values = np.array([i for i, _ in rows]), np.floor(256 * np.array([v for _, v in rows])).astype(int)
    expected = set()
    for own, query in zip(ids[ids % 50 == 0], values[ids % 50 == 0]):
        scores = values @ query
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != own][:5]
        expected |= {(int(own), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)}
    assert {tuple(r) for r in topk.top_inner_products(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected
    assert topk.top_inner_products(vectors, vectors.limit(0)).count() == 0
    assert topk.top_inner_products(vectors.limit(0), vectors.where("vec_id = 50")).count() == 0


def test_top_products_of_one_hot_and_repeated_vectors(spark):
    rows = [(i, [int(i % 12 == j) * 256 for j in range(12)]) for i in range(1, 200)] + [(0, [256] + [0] * 11)] * 8
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = [tuple(r) for r in topk.top_inner_products(vectors, vectors.where("vec_id = 0").limit(1)).collect()]
    assert sorted(found) == [(0, n, 12 * n, 65536) for n in range(1, 6)]


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_DOCS", 40)  # several rank ranges in a source
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randint(1, 60)), rng.choice(["b", "b", "b", "a", "c", None])) for i in range(600)]
    rows += [(700, None, "empty"), (701, "x", "zz")]
    docs = frame(spark, rows)
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows)
    total = sum(r["size"] for r in mixed)
    assert abs(sum({r.source: r.target for r in mixed}.values()) - 1.5 * total) < 1e-6 * total
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert own[0].target <= 2 * own[0].source_size + 1e-9
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 3, source
    copies = {r.doc_id: r.copies for r in mixed}
    assert set(copies.values()) <= {0, 1, 2}
    again = mixing.mixed_documents(docs)
    assert again.columns == docs.columns
    assert {r.doc_id: r["count"] for r in again.groupBy("doc_id").count().collect()} == {i: n for i, n in copies.items() if n}
    assert mixing.mix(spark.createDataFrame([], COLUMNS)).count() == 0


def test_a_text_with_many_copies_is_divided_among_ranges(spark):
    rng = random.Random(7)
    docs = frame(spark, [(i, "copied text" if i % 5 == 0 else sentence(rng, 3), "") for i in range(20_000)])
    keyed = docs.select("doc_id", sharding.text_key("text").alias("key"), sharding.id_key("doc_id").alias("tie"), F.lit(12).alias("size"))
    sizes = [r["count"] for r in sharding._ranges(keyed, 64, 20_000, 240_000).groupBy("range").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 3 * np.median(sizes)


def test_shards_are_equal_and_gapless(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(1, 40)), "") for i in range(2000)]
    rows += [(5000 + i, "the very same text " * 4, "") for i in range(1500)] + [(9000, None, ""), (9001, "", "")]
    found = sharding.shard_slots(frame(spark, rows), 8).collect()
    sizes, slots = {}, {}
    for r in found:
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    mean = sum(sizes.values()) / 8
    assert len(sizes) == 8 and all(abs(s - mean) < 0.03 * mean for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    added = {r.doc_id: r.shard for r in sharding.add_shard(frame(spark, rows), 8).collect()}
    assert added == {r.doc_id: r.shard for r in found}
    assert sharding.shard_slots(spark.createDataFrame([], COLUMNS)).count() == 0
    assert sharding.shard_slots(frame(spark, rows[:2] * 2)).count() == 4
