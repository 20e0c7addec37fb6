"""From raw export tables to typed, classified survey records.

``survey_records`` maps each export layout onto the canonical fields by header
priority and unions the layouts; ``typed_records`` adds cleaning, parsing and
the accept/reject decision in one projection, so a load reads each raw column
once and stays inside one code-generated stage until its first shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from pollstar.functions import clean_text
from pollstar.functions.numbers import with_id, with_money, with_years
from pollstar.schema import FIELD_HEADERS, FIELDS, YEARS_HEADERS

MISSING_ID_OR_COUNTRY = "missing_id_or_country"
BAD_ID = "bad_id"

CARRIED = ("source_file", "line_no", "exported_at")


def _header(df: DataFrame, headers) -> str | None:
    present = set(df.columns)
    return next((h for h in headers if h in present), None)


def _field(df: DataFrame, headers) -> Column:
    h = _header(df, headers)
    return F.col(f"`{h}`") if h else F.lit(None).cast("string")


def resolve_headers(df: DataFrame, layout: str | None = None,
                    carry: tuple[str, ...] = CARRIED) -> DataFrame:
    """Canonical fields of one export table, values unchanged.

    Each field takes the first of its headers that exists in the table (case
    sensitive), even when that value is blank; a field with no header is null.
    """
    cols = [F.col(c) for c in carry]
    if layout is not None:
        cols.append(F.lit(layout).alias("layout"))
    cols += [_field(df, headers).alias(name) for name, headers in FIELD_HEADERS]
    return df.select(*cols)


def survey_records(current: DataFrame, legacy: DataFrame, with_submitted: bool = False) -> DataFrame:
    """Both export layouts as one frame of canonical fields plus ``layout``."""
    frames = []
    for df, layout in ((current, "current"), (legacy, "legacy")):
        r = resolve_headers(df, layout)
        if with_submitted:
            sub = F.col("submitted_at") if "submitted_at" in df.columns else F.lit(None).cast("timestamp")
            r = r.withColumn("submitted_at", sub)
        frames.append(r)
    return reduce(lambda a, b: a.unionByName(b), frames)


def first_non_empty(df: DataFrame, headers=YEARS_HEADERS) -> Column:
    """First non-blank cleaned value among the headers the table has."""
    present = [h for h in headers if h in df.columns]
    if not present:
        return F.lit(None).cast("string")
    return F.coalesce(*[clean_text(F.col(f"`{h}`")) for h in present])


def clean_fields(records: DataFrame, fields=FIELDS) -> DataFrame:
    """Every canonical field with outer white space removed and blanks as null."""
    return records.select(*[clean_text(c).alias(c) if c in fields else F.col(c)
                            for c in records.columns])


def classify(records: DataFrame) -> DataFrame:
    """Add ``response_id``, ``id_status``, ``accepted`` and ``reject_reason``.

    Checks run in order: a missing id or country, then an id that is not an
    integer.  ``response_id`` is kept for accepted records only.
    """
    out = with_id(records, "response_id_text", "_rid", "id_status")
    has_country = clean_text("country").isNotNull()
    # Accepted exactly when the id parsed and the country is present; this
    # short form is what a pushed-down filter on ``accepted`` evaluates.
    accepted = F.col("_rid").isNotNull() & has_country
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when((F.col("id_status") == "missing") | ~has_country, F.lit(MISSING_ID_OR_COUNTRY))
              .otherwise(F.lit(BAD_ID)))
    return (out.withColumn("accepted", accepted)
            .withColumn("reject_reason", reason)
            .withColumn("response_id", F.when(F.col("accepted"), F.col("_rid")))
            .drop("_rid"))


def typed_records(records: DataFrame) -> DataFrame:
    """Classified records with cleaned text and parsed numbers.

    Adds ``salary`` / ``comp_overflow`` and ``years`` / ``years_overflow``;
    every text field is cleaned (``comp_text`` and ``years_text`` keep their
    raw value for reporting).
    """
    text_fields = [f for f in FIELDS if f not in ("response_id_text", "comp_text", "years_text")]
    cleaned = records.select(*[clean_text(c).alias(c) if c in text_fields else F.col(c)
                               for c in records.columns])
    out = with_years(with_money(classify(cleaned), "comp_text"), "years_text")
    return out
