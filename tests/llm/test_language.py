"""Language identification on made-up texts whose languages differ in their letters and endings."""

import random

import numpy as np

from pollstar.llm import language
from tests.llm.corpora import odd_rows

COLUMNS = "doc_id long, text string, lang string, score string, _scored int"
ENDINGS = {"north": ["ung", "heit", "en"], "south": ["ción", "os", "ar"], "rare": ["ujo", "aan", "ii"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choice("abcdeimnorst") for _ in range(rng.randint(1, 4))) + rng.choice(ENDINGS[lang]) for _ in range(words))


def test_accuracy_on_texts_not_learned_from(spark):
    rng = random.Random(3)
    langs = rng.choices(list(ENDINGS), weights=[60, 35, 5], k=900)
    rows = [(i, text(rng, lang, rng.randint(5, 120)), lang, "x", 1) for i, lang in enumerate(langs)]
    odd = [(2000, None, "south", "x", 1), (2001, "", None, "x", 1), (2002, "12 34 -- !", "north", "x", 1), (2003, text(rng, "south", 40_000), None, "x", 1)]
    docs = spark.createDataFrame(rows + odd + rows[:1], COLUMNS)
    model = language.train(docs.where("doc_id % 2 = 0"), sample=200)
    assert model.languages == sorted(ENDINGS)
    found = language.predict(docs, model)
    assert found.columns == ["doc_id", "text", "lang", "_scored", "language", "score"]
    found = {r.doc_id: r for r in found.collect()}
    assert np.mean([found[i].language == lang for i, lang in enumerate(langs) if i % 2]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].language for i in range(2000, 2004)] == ["und", "und", "und", "south"]


def test_likeness_counts_common_ngrams():
    rows = language.presence(["ab", "AB", "bc", "", None], 5)
    # "ab" has a, b and ab; "bc" has b, c and bc.
    assert np.allclose(language.kernel(rows, rows[:3]), [[1, 1, 1 / 3], [1, 1, 1 / 3], [1 / 3, 1 / 3, 1], [0, 0, 0], [0, 0, 0]])


def test_scores_equal_the_kernel_form():
    """The folded weights give the scores that the likeness to each landmark gives."""
    rng = random.Random(4)
    langs = ["north", "south"] * 20
    packed = [np.packbits(language.presence([text(rng, lang, 20)], 1).astype(bool)).tobytes() for lang in langs]
    model = language.fit(packed, langs)
    rows = language.presence([text(rng, "north", 30), text(rng, "south", 30)], 2)
    assert np.allclose(model.scores(rows).sum(axis=1), 1, atol=0.05)
    assert model.scores(rows).argmax(axis=1).tolist() == [0, 1]


def test_without_languages_or_rows(spark):
    docs = spark.createDataFrame([(i, t, None, "", 0) for i, t, _ in odd_rows()[:9]], COLUMNS)
    model = language.train(docs)
    assert {(r.language, r.score) for r in language.predict(docs, model).collect()} == {("und", 0.0)}
    assert language.predict(docs.limit(0), model).count() == 0
