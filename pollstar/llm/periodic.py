"""Periodic runs: stretches of words that repeat themselves at a fixed distance.

A run of period q starts, somewhere in its first q words, with a Lyndon word
(one smaller than all its proper endings) of q words, which is then repeated.
For one of the two orders of the alphabet, ascending or descending, that word
is the longest Lyndon word at its place.  So the longest Lyndon words under
both orders name every run; each is then extended word by word to both sides.

The Lyndon words come from the first phase of a suffix sorter that works by
groups.  Places start in one group per word.  The greatest unfinished group is
finished next: each of its places hands its Lyndon word to the closest
unfinished place before it, which joins it to its own and moves to a new group
just above its old one.  Places that end in one group have equal Lyndon words.

Only stretches in which every three words occur again in the text can lie in a
run of four periods or more, so the rest of a text is never grouped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Words and periods that a run has at least.
LEAST_WORDS = 6
LEAST_PERIODS = 4

_RUN = StructType().add("start", "long").add("length", "long").add("period", "long")


def lyndon_words(ranks: list[int]) -> tuple[list[int], list[int]]:
    """For every place the length of the longest Lyndon word there, and a number shared by equal ones.

    ``ranks`` are the words as numbers from 0 without gaps; a higher number is a greater word.
    """
    length, group = [1] * len(ranks), list(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    # Entry i + 1 leads to the closest unfinished place at or before i (plus 1; 0: there is none).
    before = list(range(len(ranks) + 1))
    current = len(members) - 1
    while current >= 0:
        own = [place for place in members[current] if group[place] == current]
        for place in own:
            before[place + 1] = place
        times: dict[int, int] = {}
        for place in own:
            found = place
            while before[found] != found:
                found = before[found]
            at = place
            while at != found:
                before[at], at = found, before[at]
            if found:
                times[found - 1] = times.get(found - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, n in times.items():
            moved.setdefault((n, group[place]), []).append(place)
        # More repetitions sort higher, so they leave first and end up on top.
        for (n, old), places in sorted(moved.items(), reverse=True):
            new = len(members)
            members.append(places)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in places:
                group[place] = new
                length[place] += n * length[own[0]]
        current = below[current]
    return length, group


def _runs_within(words: list[int]) -> set[tuple[int, int, int]]:
    """Start, length and period of the runs of a stretch."""
    ranks = {word: rank for rank, word in enumerate(sorted(set(words)))}
    ascending = [ranks[word] for word in words]
    found = set()
    for order in (ascending, [len(ranks) - 1 - rank for rank in ascending]):
        length, group = lyndon_words(order)
        for place, period in enumerate(length):
            after = place + period
            if after >= len(words) or group[after] != group[place] or (place >= period and group[place - period] == group[place]):
                continue  # not repeated, or itself a repetition of the one before
            start, end = place, after + period
            while start > 0 and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.add((start, end - start, period))
    return found


def _repeating_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches, end exclusive, in which every three words occur again somewhere in the text."""
    if len(words) < LEAST_WORDS:
        return []
    size = int(words.max()) + 1
    threes = (words[:-2] * size + words[1:-1]) * size + words[2:]  # an overflow can only add stretches
    order = np.argsort(threes)
    again = np.flatnonzero(np.diff(threes[order]) == 0)
    if not len(again):
        return []
    edges = np.zeros(len(words) + 2, dtype=np.int8)
    starts = np.zeros(len(words), dtype=bool)
    starts[order[again]] = starts[order[again + 1]] = True
    covered = starts.copy()
    covered[1:] |= starts[:-1]
    covered[2:] |= starts[:-2]
    edges[1:-1] = covered
    bounds = np.flatnonzero(np.diff(edges))
    return [(int(s), int(e)) for s, e in zip(bounds[0::2], bounds[1::2], strict=True) if e - s >= LEAST_WORDS]


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run among words, by start and period.

    A run has at least six words and four periods; its period is the smallest
    that fits, and no neighbouring word continues it.
    """
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), dtype=np.int64, count=len(words))
    runs = [(start + at, length, period) for start, end in _repeating_stretches(codes)
            for at, length, period in _runs_within(codes[start:end].tolist())]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, one space apart, without those that a run repeats after its first period."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


@F.pandas_udf(StructType().add("runs", ArrayType(_RUN)).add("collapsed", "string"))
def _scanned(texts: pd.Series) -> pd.DataFrame:
    found, collapsed = [], []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()  # at ASCII white space
        runs = periodic_runs(words)
        found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
        collapsed.append(_collapsed(words, runs).decode("utf-8", "surrogatepass"))
    return pd.DataFrame({"runs": pd.Series(found, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})


def find_periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, runs (start, length, period, in words from 0) and collapsed, the text with every run cut to one period.

    Words lie between ASCII white space and match byte for byte.  A null,
    empty or blank text has no runs and an empty collapsed text.  Texts are
    searched whole, however long; repeated rows are searched each; an empty
    table gives an empty result; other columns are ignored.
    """
    return (docs.select(F.col(doc_id).alias("doc_id"), _scanned(F.col(text)).alias("_found"))
            .select("doc_id", "_found.runs", "_found.collapsed"))
