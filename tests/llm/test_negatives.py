"""Hard negatives against a brute-force search over made-up vectors."""

import numpy as np
import pytest

from pollstar.llm import jobs, negatives


def brute(rows, anchors):
    found = set()
    ids, labels, values = [np.array(c) for c in zip(*rows, strict=True)]
    for own in anchors:
        at = int(np.flatnonzero(ids == own)[0])
        scores = values @ values[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at]
        for pos in [i for i in order if labels[i] == labels[at]][:5]:
            wrong = [i for i in order if labels[i] != labels[at] and 50 * scores[pos] <= 100 * scores[i] <= 95 * scores[pos]][:3]
            found |= {(own, int(ids[pos]), n, int(ids[i]), int(scores[pos]), int(scores[i])) for n, i in enumerate(wrong, 1)}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equal_to_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", 90)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 6)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 6))
    table = [(i, (centres[i % 8] + spread * rng.normal(size=6)).round(1).tolist(), int(rng.integers(4))) for i in range(700)]
    table += [(700 + i, table[3][1], i % 3) for i in range(60)]  # ties
    table += [(1000 + 50 * i, [float(i == j) for j in range(6)], i % 2) for i in range(6)] + [(1350, [0.0] * 6, 1)]
    odd = [(2000, None, 1), (2050, [1.0, None], 1), (2100, [float("nan")] * 6, 1), (2150, [1.0] * 6, None)]
    frame = spark.createDataFrame(table + odd + table[:2], "vec_id long, embedding array<double>, label int")
    found = [tuple(r) for r in jobs.hard_negative_report(frame).collect()]
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in table]
    assert len(found) == len(set(found))
    assert set(found) == brute(rows, [i for i, _, _ in rows if i % 50 == 0])
    assert jobs.hard_negative_report(frame.limit(0)).count() == 0


def test_few_rows_are_scored_when_anchors_are_close():
    rng = np.random.default_rng(6)
    vectors = (256 * rng.normal(size=(500, 8))).astype(np.int64)
    tree = negatives.AnchorTree(list(range(40)), [0] * 40, (vectors[0] + rng.integers(-2, 3, size=(40, 8))).tolist())
    taken = [len(rows) for _, rows, _ in tree.scan(vectors, lambda at, low, high: np.flatnonzero((high >= 90_000) & (low <= 95_000)))]
    assert max(taken[1:]) < 100
