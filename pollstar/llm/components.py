"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (a node of it) for every node of the links (a, b).

    Each pass moves every node to its smallest neighbour and keeps only the
    links between different targets, so the graph shrinks by a constant factor
    when nodes are numbered at random; hashes are such numbers.  Nothing is
    collected, and every pass is written to the shared folder.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    moves: list[DataFrame] = []
    while not moves or not links.isEmpty():
        near = stored(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                      .groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                      .select("node", F.least("node", "to").alias("to")), "moves")
        moves.append(stored(_moved(near, "to", near), "moves"))
        links = stored(_moved(_moved(links, "a", moves[-1]), "b", moves[-1]).where("a <> b")
                       .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = moves[0]
    for move in moves[1:]:
        found = _moved(found, "to", move)
    return stored(found.withColumnRenamed("to", "component"), "components")


def _moved(table: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """The table with the nodes in one column replaced by where they move to."""
    moves = moves.select(F.col("node").alias("_from"), F.col("to").alias("_to"))
    return (table.join(moves, F.col(column) == F.col("_from"), "left")
            .withColumn(column, F.coalesce("_to", column)).drop("_from", "_to"))
