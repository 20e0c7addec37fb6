"""Near-duplicate groups, repeated strings and passages against brute force over small made-up corpora."""

import random
import re

import numpy as np

from pollstar.llm import components, jaccard_join, passages, repeated_strings
from tests.llm.corpora import COLUMNS, frame, odd_rows, sentence


def words(text):
    low = str.maketrans({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(low))


def shingles(text, k):
    w = words(text)
    return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def smallest_reachable(nodes, linked):
    names = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(names[a], names[b])
            if names[a] != low or names[b] != low:
                names[a] = names[b] = low
                changed = True
    return names


def test_components(spark):
    links = [(1, 9), (9, 4), (4, 7), (20, 21), (21, 20), (5, 5)] + [(100 + i, 101 + i) for i in range(60)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found[1] == found[9] == found[4] == found[7] != found[20] == found[21]
    assert len({found[100 + i] for i in range(61)}) == 1 and 5 not in found


def test_similar_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 900)  # several blocks for one family
    rows = odd_rows()
    for k, percent in ((4, 85), (2, 60)):
        sets = {i: shingles(t, k) for i, t, _ in rows}
        linked = [(a, b) for a in sets for b in sets
                  if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        names = smallest_reachable(sets, linked)
        found = jaccard_join.similar_groups(frame(spark, rows), k, percent).collect()
        assert len(linked) > 50
        assert {tuple(r) for r in found} == {(i, len(s), names[i]) for i, s in sets.items()}


def test_similar_sets_share_a_signature():
    """Also where most segments are empty: small sets, and large ones with all elements in few segments."""
    rng = np.random.default_rng(8)
    for percent in (60, 80, 85):
        for _ in range(4000):
            size, top = int(rng.integers(1, 90)), 1 << int(rng.integers(58, 65))
            both = np.unique(rng.integers(0, top, size=size, dtype=np.uint64, endpoint=False) if top < 1 << 64 else rng.integers(0, top - 1, size=size, dtype=np.uint64))
            spare = (100 - percent) * len(both) // 100
            less, more = rng.permutation(len(both))[:int(rng.integers(0, spare + 1))], both
            fewer = np.delete(both, less)
            assert 100 * len(fewer) >= percent * len(more)
            assert set(jaccard_join.signatures(fewer, percent).tolist()) & set(jaccard_join.signatures(more, percent).tolist())


def test_links_join_the_groups_of_all_similar_pairs():
    """Within one block and between two; also where similar sets meet only through a third."""
    rng = np.random.default_rng(4)
    for percent in (60, 80, 85):
        sets = []
        for _ in range(12):
            current = rng.integers(0, 400, size=int(rng.integers(1, 60))).astype(np.uint64)
            for _ in range(12):  # a chain: each set differs a little from the one before
                sets.append(np.unique(current))
                current = np.append(current[int(rng.integers(0, 1 + len(current) // 8)):], rng.integers(0, 400, size=2).astype(np.uint64))
        for side in (np.zeros(len(sets), dtype=int), rng.integers(0, 2, size=len(sets))):
            both = [(a, b) for a in range(len(sets)) for b in range(a) if side.min() == side.max() or side[a] != side[b]]
            similar = [(a, b) for a, b in both
                       if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
            found = jaccard_join._links(sets, side, percent)
            assert len(similar) > 30 and {(max(p), min(p)) for p in found} <= set(similar)
            assert smallest_reachable(range(len(sets)), found) == smallest_reachable(range(len(sets)), similar)


def test_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(4)
    universe = rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    sets = [np.unique(rng.choice(universe, int(rng.integers(1, 500)))) for _ in range(120)]
    sets += [np.delete(s, rng.integers(0, len(s), len(s) // 12)) for s in sets if len(s) > 1]
    links = jaccard_join._sketch_links([jaccard_join.sketch(s) for s in sets], np.array([len(s) for s in sets]), np.zeros(len(sets)), 80)
    names = smallest_reachable(range(len(sets)), links)
    similar = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert len(similar) > 50 and all(names[a] == names[b] for a, b in similar)


def test_chance_matches_are_not_compared_by_text(spark, monkeypatch):
    """Unrelated texts with a common passage share signatures, but only the near copies among them become a family."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SKETCHES", 25)  # several blocks for one signature
    rng, families = random.Random(3), []
    common = [f"c{i}" for i in range(60)]
    texts = [" ".join(common + [f"w{rng.randrange(10**9)}" for _ in range(100)]) for _ in range(80)]
    texts += [texts[0] + " more", texts[41] + " words"]
    compare = jaccard_join._family_links
    monkeypatch.setattr(jaccard_join, "_family_links", lambda texts, nodes, found, *rest: families.append(found.count()) or compare(texts, nodes, found, *rest))
    found = jaccard_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id != r.component_id} == {80: 0, 81: 41}
    assert families == [4]


def test_a_large_group_of_near_copies_is_linked_once_each():
    rng = np.random.default_rng(5)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.append(np.delete(base, rng.integers(0, 100)), np.uint64(1000 + i)) for i in range(10_000)]
    assert len(jaccard_join._links(sets, np.zeros(len(sets), dtype=int), 85)) == len(sets) - 1


def test_repeated_rows_and_empty_tables(spark):
    rows = odd_rows()[:3] * 2
    assert jaccard_join.similar_groups(frame(spark, rows)).count() == 6
    empty = spark.createDataFrame([], COLUMNS)
    assert jaccard_join.similar_groups(empty).count() == 0
    assert repeated_strings.remove_repeated_strings(empty).count() == 0
    assert passages.near_duplicate_passages(empty).count() == 0


def test_repeated_strings_equal_brute_force(spark):
    rows = odd_rows()
    for length in (100, 40):
        seen, expected = set(), {}
        for i, text, _ in sorted(rows, key=lambda r: r[0]):
            data = (text or "").encode()
            gone = bytearray(len(data))
            for p in range(len(data) - length + 1):
                piece = data[p:p + length]
                if piece in seen:
                    gone[p:p + length] = b"\1" * length
                seen.add(piece)
            expected[i] = (len(data), [m.span() for m in re.finditer(b"\1+", bytes(gone))],
                           bytes(b for b, g in zip(data, gone) if not g))
        found = repeated_strings.remove_repeated_strings(frame(spark, rows), length).collect()
        assert {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in found} == expected


def test_passages_cover_exact_repetitions(spark):
    rows, first, wanted = odd_rows(), {}, {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        w = words(text)
        for p in range(len(w) - 49):
            if first.setdefault(tuple(w[p:p + 50]), i) != i:
                wanted.setdefault(i, set()).add(p)
    found = {}
    for r in passages.near_duplicate_passages(frame(spark, rows)).collect():
        assert r.match_doc_id < r.doc_id and r.similarity >= 0.8 and r.end - r.start >= 50
        found.setdefault(r.doc_id, set()).update(range(r.start, r.end - 49))
    assert all(wanted[i] <= found.get(i, set()) for i in wanted)
    assert not set(found) & set(range(40))  # unrelated texts are left alone


def test_passages_longer_than_in_the_first_document(spark):
    rng = random.Random(5)
    notice = sentence(rng, 60).split()
    rows = [(i, " ".join([sentence(rng, 30), *notice[:45 if i == 1 else 60], sentence(rng, 30)]), "") for i in range(1, 30)]
    found = passages.near_duplicate_passages(frame(spark, rows)).collect()
    assert {r.doc_id for r in found if r.start <= 30 and r.end >= 90} == set(range(3, 30))


def test_edited_passage_inside_a_copy_of_another_document(spark):
    rng, rows = random.Random(6), []
    for i in range(5):
        copied, inserted = sentence(rng, 400).split(), sentence(rng, 60).split()
        edited = [*inserted[:30], "edited", *inserted[31:]]
        rows += [(i, " ".join(copied), ""), (10 + i, " ".join([sentence(rng, 30), *inserted, sentence(rng, 30)]), ""),
                 (20 + i, " ".join(copied[:200] + edited + copied[200:]), "")]
    found = {(r.doc_id, r.match_doc_id) for r in passages.near_duplicate_passages(frame(spark, rows)).collect()}
    assert found == {(20 + i, j + i) for i in range(5) for j in (0, 10)}


def test_edited_passages_are_found_whichever_document_comes_first(spark):
    """Every part of the passage also stands in an earlier document that lacks the rest of it."""
    rng = random.Random(7)
    passage = sentence(rng, 90).split()
    rows = [(i, " ".join([sentence(rng, 40), *passage[15 * i:15 * i + 30], sentence(rng, 40)]), "") for i in range(5)]
    for i, at in ((10, 44), (11, 46)):
        rows.append((i, " ".join([sentence(rng, 40), *passage[:at], "edited", *passage[at + 1:], sentence(rng, 40)]), ""))
    found = passages.near_duplicate_passages(frame(spark, rows)).collect()
    assert [(r.doc_id, r.start, r.end, r.match_doc_id, r.match_start, r.match_end) for r in found] == [(11, 40, 130, 10, 40, 130)]


def test_an_edit_anywhere_in_a_passage_is_allowed():
    rng = np.random.default_rng(3)
    for at in range(5, 41):
        a, b = (rng.integers(0, 1 << 62, 200, dtype=np.uint64) for _ in range(2))
        a[70:120] = b[30:80]
        a[70 + at:75 + at] += np.uint64(1)
        assert [x[:4] for x in passages.common_passages(a, b, 46, 0.8)] == [(70, 120, 30, 80)]
