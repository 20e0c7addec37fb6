"""Small made-up corpora with odd rows, and extra columns whose names clash with the operators' own."""

import random

COLUMNS = "doc_id long, text string, source string, size long, key string, spans string, rank int, target string"


def frame(spark, rows):
    """Documents from (doc_id, text, source) rows."""
    return spark.createDataFrame([(i, t, s, 1, "k", "s", 2, None) for i, t, s in rows], COLUMNS)


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


def odd_rows(seed=3):
    """Copies, near copies, shared passages, repeated rows, null, empty, blank and very long texts."""
    rng = random.Random(seed)
    rows, shared = [], sentence(rng, 70)
    for i in range(40):
        rows.append((i, sentence(rng, rng.randint(1, 220)), f"s{i % 3}"))
    base = sentence(rng, 200).split()
    for i in range(40, 60):
        near = list(base)
        for _ in range(rng.randint(0, 6)):
            near[rng.randrange(len(near))] = "Ünder"
        rows.append((i, " ".join(near), "s0"))
    for i in range(60, 66):
        rows.append((i, sentence(rng, 40) + "\n" + shared + "\t" + sentence(rng, 30), "s1"))
    rows += [(70, None, "s0"), (71, "", None), (72, " \n\t ", None), (73, "one", "s2"), (74, "ONE", "s2"),
             (75, "ab " * 3000, "s2"), (76, sentence(rng, 30_000), None), (77, rows[3][1], "s1"), (78, rows[3][1], "s1"),
             (79, "naïve – straße 中文 " * 20, "s1")]
    return rows
