"""Groups of documents whose word shingles overlap by a given Jaccard similarity, exactly.

Signatures come from a partition of the hash universe.  Two sets of a size band
that are similar enough differ in at most h elements, so if the universe is cut
into h + 1 segments, the two sets agree on at least one (pigeonhole).  Each
segment subset of a document is hashed into one signature.  Small subsets cost
most, as unrelated sets share them by chance, and empty ones match everywhere.
So there are spare segments, and every set leaves out as many of its smallest
subsets.  A set with more empty segments than spare ones also gets the
one-deletion neighbourhoods of as many segments as its gaps call for, so
signatures are spent only where a match could otherwise be missed.

Unrelated documents still share some signatures by chance, the more the larger
the corpus.  So sets that share a signature are first compared by sketches of
a few bits per shingle, which give a lower bound of what two sets differ in.
Documents that the sketches can't tell apart form candidate families.  A family is compared
exactly, in blocks of bounded size, with each task reporting only the links
that join groups, never all pairs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from pollstar.llm.components import components
from pollstar.llm.stored import in_parts, stored, temporary
from pollstar.llm.textops import SPACED, mix, shingle_hashes, word_hashes

#: Shingles of one side of a block comparison, on average, at most.
BLOCK_SHINGLES = 1_000_000
#: Sketches of one side of a block comparison, on average, at most; smaller comparisons are brought together up to it.
BLOCK_SKETCHES = 20_000
#: Segments for each spare one.
SEGMENTS_PER_SPARE = 4


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``k`` words."""
    hashes = np.sort(shingle_hashes(word_hashes(text, SPACED), k))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


@cache
def _band_tops(percent: int) -> list[int]:
    """Largest set size of every band: similar sets lie in the same or in neighbouring bands."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, 100 * tops[-1] // percent))
    return tops


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of which two sets with ``percent`` similarity or more share one.

    There are e more segments than two such sets can differ in elements, plus
    one, so they agree on more than e segments.  Both order their segments by the number of elements, then by position,
    and leave out the first e: the last one that they agree on is never among them.  So they
    share a signature unless all that they agree on are empty.  Say that is so: they agree on a segments, and c others are empty
    in one set and hold one element in the other.  Then fewer than a segments hold two
    differences or more.  Hence one of the first 2a + c segments, if there are so many, holds exactly one
    difference and is empty in neither: there the larger subset less one element is
    the smaller.  Each set has at least a + c segments with one element or none, so it covers
    twice that number.  Where there are not so many segments, both sets give
    their elements one by one, of which they have some in common.
    """
    if len(shingles) == 0:
        return shingles
    tops = _band_tops(percent)
    band = int(np.searchsorted(tops, len(shingles)))
    values = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values)])
    out = []
    for group in (band, band + 1):
        n = 2 * tops[group] * (100 - percent) // (100 + percent) + 1
        spare = n // SEGMENTS_PER_SPARE
        n += spare
        inner = np.arange(1, n, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // n)
        edges = np.concatenate([[0], np.searchsorted(shingles, inner), [len(shingles)]])
        sizes, subsets = np.diff(edges), sums[edges[1:]] - sums[edges[:-1]]
        salts = mix(np.arange(n, dtype=np.uint64) + np.uint64(group << 40))
        gaps = int((sizes == 0).sum())
        out.append(mix(subsets ^ salts)[np.argsort(sizes, kind="stable")[max(gaps, spare):]])
        if gaps > spare:
            covered = 2 * int((sizes < 2).sum())
            at = np.repeat(np.arange(n), sizes)
            out.append(mix((subsets[at] - values) ^ salts[at])[(sizes[at] > 1) & (at < covered)])
            if covered > n:
                out.append(mix(values ^ mix(np.array([group << 40 | 1 << 39], dtype=np.uint64))))
    return np.concatenate(out)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the numbers of shingles in bins, in 64-bit words; there are two bins for each shingle at least.

    Every shingle that only one of two sets has changes one parity, so their sketches
    differ in no more bits than the sets do in shingles.
    """
    bins = max(64, 2 << (max(1, len(shingles)) - 1).bit_length())
    counts = np.bincount((mix(shingles) & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _sketch_links(sketches: list[np.ndarray], sizes: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (positions) that join the groups of sets which may be similar, by their sketches (see ``_links``)."""
    words = min(len(s) for s in sketches)
    # A wider sketch is folded: its bins are twice, four times ... as many.
    table = np.array([np.bitwise_xor.reduce(np.asarray(s).view(np.uint64).reshape(-1, words), axis=0) for s in sketches])
    crossing = side.min() != side.max()
    left = np.ones(len(table), dtype=bool)
    out = []
    for seed in range(len(table)):
        reached = [seed] if left[seed] else []
        left[seed] = False
        while reached:
            x = reached.pop()
            others = np.flatnonzero(left & (side != side[x]) if crossing else left)
            differing = np.bitwise_count(table[others] ^ table[x]).sum(axis=1, dtype=np.int64)
            found = others[(100 + percent) * differing <= (100 - percent) * (sizes[x] + sizes[others])].tolist()
            left[found] = False
            reached += found
            out += [(x, y) for y in found]
    return out


def _links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (positions) that join the sets' groups; between two sides, or within the only one.

    A set that a link has reached is never looked for again, only its own
    links to sets not reached yet are.  So a group of many copies costs about
    as much as its size, not its square.
    """
    sizes = np.array([len(s) for s in sets])
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    terms, term_of = np.unique(np.concatenate(sets), return_inverse=True)
    by_term = np.argsort(term_of, kind="stable")
    crossing = side.min() != side.max()
    left, indexed = np.ones(len(sets), dtype=bool), 0
    out = []
    for seed in range(len(sets)):
        reached = [seed] if left[seed] else []
        left[seed] = False
        while reached:
            x = reached.pop()
            if not indexed or 2 * left.sum() < indexed:  # list the holders of every shingle anew, without reached sets
                indexed = max(1, int(left.sum()))
                by_term = by_term[left[owner[by_term]]]
                holders, counts = owner[by_term], np.bincount(term_of[by_term], minlength=len(terms))
                starts = np.cumsum(counts) - counts
            mine = term_of[firsts[x]:firsts[x + 1]]
            # A similar set lacks few of x's shingles, so it has one of the rarest.
            rare = mine[np.argsort(counts[mine], kind="stable")[:(100 - percent) * len(mine) // 100 + 1]]
            if not left[holders[_ranges(starts[rare], counts[rare])]].any():
                continue
            common = np.bincount(holders[_ranges(starts[mine], counts[mine])], minlength=len(sets))
            similar = left & (100 * common >= percent * (sizes[x] + sizes - common))
            if crossing:
                similar &= side != side[x]
            found = np.flatnonzero(similar)
            left[found] = False
            reached += found.tolist()
            out += [(x, y) for y in found.tolist()]
    return out


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    return np.arange(int(counts.sum())) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def similar_groups(docs: DataFrame, k: int = 4, percent: int = 85, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    Two documents are linked when their sets of ``k``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; the component is named by
    the smallest doc_id that links lead to.  A text of fewer words is one
    shingle; one without words, or null, is linked with nothing.  Repeated
    rows give a row each; other columns are ignored.
    """
    @F.pandas_udf(StructType().add("n", LongType()).add("set", LongType()).add("sketch", ArrayType(LongType()))
                  .add("signatures", ArrayType(LongType())))
    def profile(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, k) for t in texts]
        names = [int(mix(np.array([mix(s).sum(dtype=np.uint64)]) + np.uint64(len(s))).view(np.int64)[0]) for s in sets]
        return pd.DataFrame({"n": [len(s) for s in sets], "set": names, "sketch": [sketch(s) for s in sets],
                             "signatures": [signatures(s, percent).view(np.int64) for s in sets]})

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash"))
    signed = texts.select("doc_id", "text_hash", profile("text").alias("p")).select("doc_id", "text_hash", "p.*")
    with temporary(signed, "signed-profiles") as signed:
        profiles = stored(signed.drop("signatures", "sketch"), "profiles")
        families = _families(signed, percent)
    # Equal sets are one node from here on, named by a hash and held by its first document.
    nodes = stored(profiles.where("n > 0").groupBy("set").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("n").alias("n")), "sets")
    links = _family_links(texts, nodes, families, k, percent)
    found = components(links).withColumnRenamed("node", "set").join(nodes, "set").select("set", "component", "first.doc_id")
    names = stored(found.join(found.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
                   .select("set", "component_id"), "set-groups")
    named = stored(nodes.join(names, "set", "left").select("set", F.coalesce("component_id", "first.doc_id").alias("component_id")), "set-groups")
    return (profiles.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(named, "set", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _families(signed: DataFrame, percent: int) -> DataFrame:
    """set and family: sets joined by shared signatures, where their sketches allow them to be similar."""
    def meet(signed: DataFrame) -> DataFrame:
        name = F.xxhash64("set")
        shared = (signed.groupBy("signature").agg(F.min("set").alias("a"), F.max("set").alias("b"), F.sum(name.bitwiseAND(0x7FFFFFFF)).alias("x"),
                                                  F.sum(F.shiftrightunsigned(name, 33)).alias("y")).where("a < b"))
        # Near copies share most signatures; one is enough of those that the very same sets have.
        shared = shared.groupBy("a", "b", "x", "y").agg(F.min("signature").alias("signature")).select("signature")
        # Both sides grow with the corpus, so neither is ever broadcast.
        return signed.join(stored(shared, "signatures").hint("merge"), "signature").select("signature", "set").distinct()

    members = in_parts(signed.select("set", F.explode("signatures").alias("signature")), "signature", meet, "sharing-sets")
    return components(_possible_links(members, signed, percent)).select(F.col("node").alias("set"), F.col("component").alias("family"))


def _possible_links(members: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the sets of a signature which may be similar by their sketches."""
    bundles = members.count() // BLOCK_SKETCHES + 1
    sketches = signed.groupBy("set").agg(F.any_value("n").alias("n"), F.any_value("sketch").alias("sketch"))
    blocks = members.groupBy("signature").agg(F.ceil(F.count("*") / BLOCK_SKETCHES).cast("int").alias("blocks"))
    # As for families below: block (i, j) compares part i with part j.
    spread = (members.join(blocks, "signature").join(sketches, "set")
              .withColumn("part", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
              .withColumn("bundle", F.when(F.col("blocks") == 1, F.pmod("signature", F.lit(bundles))).otherwise(F.col("signature")))
              .select("bundle", "signature", "set", "n", "sketch", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))

    def compare(bundle: pd.DataFrame) -> pd.DataFrame:
        bundle = bundle.sort_values("signature", kind="stable")
        signature, names, sizes, side = (bundle[c].to_numpy() for c in ("signature", "set", "n", "part"))
        sketches, crossing = bundle["sketch"].to_numpy(), bundle["i"].iat[0] != bundle["j"].iat[0]
        cuts = [0, *(np.flatnonzero(signature[1:] != signature[:-1]) + 1).tolist(), len(signature)]
        found = []
        for start, end in zip(cuts, cuts[1:]):
            if not crossing or side[start:end].min() != side[start:end].max():
                found += [(names[start + x], names[start + y]) for x, y in _sketch_links(sketches[start:end], sizes[start:end], side[start:end], percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return spread.drop("other").groupBy("bundle", "i", "j").applyInPandas(compare, "a long, b long")


def _family_links(texts: DataFrame, nodes: DataFrame, families: DataFrame, k: int, percent: int) -> DataFrame:
    """Links (a, b) between sets of one family, compared block by block."""
    members = families.join(nodes, "set")
    blocks = stored(members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")), "families")
    part = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    members = stored(members.join(blocks, "family").select("set", "family", "blocks", part.alias("part"), "first.*"), "members")
    # Block (i, j) compares part i with part j; a part goes to every block that has its number.
    spread = (texts.join(members, ["doc_id", "text_hash"])
              .select("set", "family", "part", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets, names = [shingle_set(t, k) for t in block["text"]], block["set"].to_numpy()
        crossing = block["i"].iat[0] != block["j"].iat[0]
        side = block["part"].to_numpy()
        found = _links(sets, side, percent) if not crossing or side.min() != side.max() else []
        return pd.DataFrame({"a": [names[x] for x, _ in found], "b": [names[y] for _, y in found]}, dtype="int64")

    return (spread.select("family", "i", "j", "part", "set", "text").groupBy("family", "i", "j")
            .applyInPandas(compare, "a long, b long"))
