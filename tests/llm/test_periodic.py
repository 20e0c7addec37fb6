"""Periodic runs against a brute-force search.  All texts are made up."""

import hashlib
import random

from pollstar.llm import jobs
from pollstar.llm.periodic import find_periodic_runs, lyndon_words, periodic_runs
from tests.llm.corpora import COLUMNS, frame, odd_rows


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)  # the smallest period comes first
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(300):
        drawn = [rng.randrange(3) for _ in range(rng.randint(0, 14))]
        words = [sorted(set(drawn)).index(w) for w in drawn]
        expected = []
        for i in range(len(words)):
            lyndon = [e - i for e in range(i + 1, len(words) + 1) if all(words[i:e] < words[s:e] for s in range(i + 1, e))]
            expected.append(max(lyndon))
        length, group = lyndon_words(words)
        assert length == expected
        for i in range(len(words)):
            for j in range(len(words)):
                assert (group[i] == group[j]) == (words[i:i + length[i]] == words[j:j + length[j]])


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(3000):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 40))]
        start, period = rng.randrange(len(words) + 1), rng.randint(1, 7)
        words[start:] = [words[start + i % period] if start + i % period < len(words) else 9 for i in range(len(words) - start)]
        assert periodic_runs(words) == brute_runs(words)


def split(text):
    return [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]


def test_report_of_odd_texts(spark):
    rows = odd_rows() + [(100, "a b c " * 2 + "a b c d " * 9 + "é é é é é é é", "s"), (101, "x y " * 200_000, None), (70, None, "again")]
    report = sorted(jobs.periodic_run_report(frame(spark, rows)).collect())
    assert len(report) == len(rows)
    for (doc_id, text, _), got in zip(sorted(rows, key=lambda r: r[0]), report, strict=True):
        words = split(text)
        runs = [(0, len(words), 2)] if doc_id == 101 else brute_runs(words) if len(words) < 5000 else periodic_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert tuple(got) == (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                              hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()), doc_id
    assert find_periodic_runs(spark.createDataFrame([], COLUMNS)).count() == 0
