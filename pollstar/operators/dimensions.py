"""Dimension building and merging with stable surrogate keys.

Labels are numbered in ascending code-point order, which is Spark's binary
string order.  A merge never changes an existing id: unseen labels are
appended after the stored maximum id.  Dimension label sets are answer options
of one survey question, so they are small; numbering them is a single sorted
pass over the distinct labels after a map-side aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pollstar.schema import DIMENSIONS


def label_counts(cleaned: DataFrame, field: str) -> DataFrame:
    """``(label, records)`` for every non-null cleaned value of ``field``."""
    return (cleaned.where(F.col(field).isNotNull())
            .groupBy(F.col(field).alias("label"))
            .agg(F.count(F.lit(1)).alias("records")))


def number_labels(labels: DataFrame, offset=0, order: tuple[str, ...] = ("label",)) -> DataFrame:
    """Add ``id`` = offset + 1, 2, ... in ``order``, by default the code-point order of ``label``."""
    w = Window.orderBy(*order)
    return labels.withColumn("id", (F.row_number().over(w) + F.lit(offset)).cast("int"))


def build_dimension(labels: DataFrame) -> DataFrame:
    """A first load's dimension: ``id`` 1..N over ``label`` (plus any extra columns)."""
    return number_labels(labels, 0)


def max_id(stored: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty dimension (one scalar to the driver)."""
    row = stored.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def max_ids(stored: dict[str, DataFrame]) -> dict[str, int]:
    """Largest stored id of several dimensions, in one small job."""
    from functools import reduce
    parts = [df.agg(F.lit(name).alias("d"), F.max(F.col(id_col).cast("long")).alias("m"))
             for name, (df, id_col) in stored.items()]
    rows = reduce(lambda a, b: a.unionByName(b), parts).collect()
    return {r["d"]: int(r["m"]) if r["m"] is not None else 0 for r in rows}


def merge_dimension(stored: DataFrame, labels: DataFrame, id_col: str, label_col: str,
                    offset: int | None = None) -> DataFrame:
    """Stored members unchanged plus unseen labels numbered after the stored max.

    ``labels`` has a ``label`` column (and optionally ``records``).  Returns
    ``id, label, is_new`` and ``records`` when given (0 for unused members).
    Merging the same labels again adds nothing.  ``offset`` (the stored
    maximum id) may be given when it is already known.
    """
    has_records = "records" in labels.columns
    old = stored.select(F.col(id_col).cast("int").alias("id"), F.col(label_col).alias("label"))
    fresh = labels.join(old.select("label"), "label", "left_anti")
    fresh = number_labels(fresh, max_id(stored, id_col) if offset is None else offset)
    cols = ["id", "label", "is_new"] + (["records"] if has_records else [])
    kept = old.withColumn("is_new", F.lit(False))
    if has_records:
        kept = (kept.join(labels.select("label", "records"), "label", "left")
                .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint")))
    return kept.select(*cols).unionByName(fresh.withColumn("is_new", F.lit(True)).select(*cols))


def as_table(dim: DataFrame, name: str, *more: str) -> DataFrame:
    """Rename ``id, label`` to the stored column names of dimension ``name``; the columns ``more`` stay."""
    _, _, id_col, label_col = DIMENSIONS[name]
    return dim.select(F.col("id").cast("int").alias(id_col), F.col("label").alias(label_col), *more)


def lookup_ids(records: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Replace label fields by dimension ids (null label or miss gives null).

    ``dims`` maps dimension name to a stored dimension table.  Adaptive
    execution broadcasts a dimension when its measured size allows it.
    """
    out = records
    for name, dim in dims.items():
        field, _, id_col, label_col = DIMENSIONS[name]
        d = dim.select(F.col(label_col).alias(f"_lbl_{name}"), F.col(id_col).cast("int").alias(id_col))
        out = out.join(d, out[field] == d[f"_lbl_{name}"], "left").drop(f"_lbl_{name}")
    return out
