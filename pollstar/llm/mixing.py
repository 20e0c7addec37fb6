"""Mix sources to target weights by Pareto order sampling.

Every source has a target number of words.  Each of its documents gets the
whole copies that the target allows for certain; the rest is a sample.  For it
documents are ranked by random odds divided by inclusion odds, and the lowest
ranks are taken until their words fill what is left.  The last place goes to
the document that fits the remaining gap best.

The plan is one row per source, so a document's copies follow from its own
row: no document is joined with another, and a source of any size is cut by
counts of rank ranges, ordering only the range at the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollstar.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in one rank range, on average, at most; one range per source is ordered row by row.
RANGE_DOCS = 4096


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def pareto_rank(doc_id: str, text: str, weight: Column, seed: int) -> Column:
    """Random odds divided by inclusion odds, scaled to (0, 1); the same in every run.

    Within a source the inclusion odds are the document's weight times a
    constant, which does not change the order and is left out.
    """
    bits = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(1 << 52))
    chance = (bits + 0.5) / float(1 << 52)
    ranked = chance / (1 - chance) / weight
    return ranked / (1 + ranked)


def document_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                   weight: Column | None = None, seed: int = 17) -> DataFrame:
    """doc_id, source, size in words and sampling rank of every document; null texts have size 0."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"),
                       pareto_rank(doc_id, text, F.lit(1.0) if weight is None else weight, seed).alias("rank"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """source, source_size, docs and target: the words wanted of each source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source's
    size; the excess is shared out again by weight until no target is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
              .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                          (F.row_number().over(by_name) - 1) % len(weights)))
              .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    # Sources fill up in the order of cap / weight; the rest share one level per unit of weight.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("cap_before"))
             / F.col("weight_left"))
    return (totals
            .withColumn("cap_before", F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
            .withColumn("weight_left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", level)
            .withColumn("open", F.col("cap") >= F.col("level") * F.col("weight"))
            .withColumn("level", F.min(F.when(F.col("open"), F.struct("cap_before", "level"))).over(everything)["level"])
            .select("source", "source_size", "docs",
                    F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target")))


def _same_source(left: str, right: str) -> Column:
    return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))


def _range() -> Column:
    return F.floor(F.col("rank") * F.col("ranges"))


def mixing_plan(sizes: DataFrame, **shares) -> DataFrame:
    """One row per source: its target, certain copies, and the ranks that get one copy more."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(
        source_targets(sizes, **shares)
        .withColumn("copies", F.floor(ratio + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
        .withColumn("ranges", F.ceil(F.col("docs") / RANGE_DOCS)), "mix-targets")
    ranked = sizes.alias("s").join(targets.where("rest > 0").alias("t"), _same_source("s", "t")).select(
        "t.source", "size", "rank", "rest", "ranges", _range().alias("range"))
    # The range at the cut: the first one up to which the words suffice.
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    at_cut = (ranked.groupBy("source", "range", "rest").agg(F.sum("size").alias("words"))
              .withColumn("upto", F.sum("words").over(ahead)).where("upto >= rest")
              .groupBy("source").agg(F.min(F.struct("range", (F.col("rest") - F.col("upto") + F.col("words")).alias("room"))).alias("cut"))
              .select("source", F.col("cut.range").alias("cut_range"), F.col("cut.room").alias("room")))
    at_cut = stored(at_cut, "mix-cuts")
    # Inside it, row by row: take ranks while they fit, then the one document closest to the gap.
    by_source = Window.partitionBy("source")
    by_rank = by_source.orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    inside = (ranked.alias("r").join(at_cut.alias("c"), _same_source("r", "c") & (F.col("range") == F.col("cut_range")))
              .select("c.source", "size", "rank", "room")
              .withColumn("filled", F.sum("size").over(by_rank))
              .withColumn("fits", F.col("filled") <= F.col("room"))
              .withColumn("gap", F.col("room") - F.coalesce(F.max(F.when(F.col("fits"), F.col("filled"))).over(by_source), F.lit(0)))
              .withColumn("miss", F.abs(F.col("size") - F.col("gap"))))
    last = inside.groupBy("source").agg(
        F.max(F.when(F.col("fits"), F.col("rank"))).alias("last_rank"),
        F.min(F.when(~F.col("fits") & (F.col("miss") < F.col("gap")), F.struct("miss", "rank")))["rank"].alias("extra_rank"))
    return stored(
        targets.alias("t").join(at_cut.alias("c"), _same_source("t", "c"), "left")
        .join(last.alias("l"), _same_source("t", "l"), "left")
        .select("t.source", "source_size", "target", "copies", "ranges", "cut_range", "last_rank", "extra_rank"), "mix-plan")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and copies to rows that have source and rank."""
    no = F.lit(False)
    sampled = (F.coalesce(_range() < F.col("cut_range"), no) | F.coalesce(F.col("rank") <= F.col("last_rank"), no)
               | F.coalesce(F.col("rank") == F.col("extra_rank"), no))
    return (sized.alias("s").join(plan.alias("p"), _same_source("s", "p"))
            .select("s.*", "source_size", "target", (F.col("copies") + sampled.cast("int")).alias("copies")))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weight: Column | None = None, seed: int = 17, **shares) -> DataFrame:
    """What the mix takes of every document: doc_id, source, size, source_size, target, copies.

    Repeated rows draw the same rank and are taken or left together; documents
    without words take no part in the targets; other columns are ignored.
    """
    sizes = stored(document_sizes(docs, doc_id, text, source, weight, seed), "mix-sizes")
    return with_copies(sizes, mixing_plan(sizes, **shares)).drop("rank")


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    weight: Column | None = None, seed: int = 17, **shares) -> DataFrame:
    """The mixed corpus: every document row as often as the mix takes it, with its own columns."""
    weight = F.lit(1.0) if weight is None else weight
    plan = mixing_plan(stored(document_sizes(docs, doc_id, text, source, weight, seed), "mix-sizes"), **shares)
    row = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                      pareto_rank(doc_id, text, weight, seed).alias("rank"))
    return (with_copies(row, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
