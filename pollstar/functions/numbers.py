"""Parsing of numeric survey answers into exact decimals and 64-bit ids.

Bad syntax gives null.  Values that parse but do not fit the stored column are
reported through an ``overflow`` flag instead, because a load must fail on
them rather than silently store null.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, functions as F

from pollstar.functions.text import clean_text

# A decimal number: optional sign, digits (any Unicode decimal digit) with
# single underscores between digits, an optional fraction and an optional
# exponent.  'NaN', 'Infinity' and hexadecimal forms are not numbers here.
_DIGITS = r"\p{Nd}+(?:_\p{Nd}+)*"
DECIMAL_SYNTAX = (r"\A[+-]?(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
                  r"(?:[eE][+-]?\p{Nd}+)?\z")

# A respondent id: optional sign, ASCII digits, single underscores between digits.
ID_SYNTAX = r"\A[+-]?[0-9]+(?:_[0-9]+)*\z"

# Years answers with an open end, compared after lower-casing.
LESS_THAN_ONE_YEAR = ("less than 1 year", "<1", "< 1")
MORE_THAN_FIFTY_YEARS = ("more than 50 years", ">50", "> 50")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Every decimal digit outside ASCII, and the ASCII digits with the same values.
_OTHER_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.decimal(c, None) is not None)
_SAME_VALUES = "".join(str(unicodedata.decimal(c)) for c in _OTHER_DIGITS)

# Numbers that are zero or round to it whatever the type: no digit but 0, or an exponent below -999.
_ZERO = r"\A[+-]?[0.]+(?:[eE].*)?\z|[eE]-0*[1-9][0-9]{3,}\z"


def _plain_number(text: Column) -> Column:
    """Number text that a cast understands: ASCII digits, no underscores, no extreme exponent of a zero."""
    ascii_text = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, _OTHER_DIGITS, _SAME_VALUES)).otherwise(text)
    plain = F.regexp_replace(ascii_text, "_", "")
    return F.when(plain.rlike(_ZERO), F.lit("0")).otherwise(plain)


def parse_decimal(text, precision: int, scale: int) -> tuple[Column, Column]:
    """Parse decimal text into ``decimal(precision, scale)``.

    Returns ``(value, overflow)``.  The value is rounded half away from zero
    to ``scale`` places; when the rounded value needs more integer digits than
    the type has, ``overflow`` is true and the value is null.  Text that is
    not a number gives a null value and a false flag.
    """
    t = _col(text)
    valid = t.rlike(DECIMAL_SYNTAX)
    wide = _plain_number(t).try_cast(f"decimal(38,{scale})")
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal(38,{scale})")
    overflow = F.coalesce(valid & (wide.isNull() | (F.abs(wide) >= limit)), F.lit(False))
    value = F.when(valid & ~overflow, wide.cast(f"decimal({precision},{scale})"))
    return value, overflow


def _money_text(text) -> Column:
    """Pay without its ',' and '$', the white space that they leave outside, and then without any '_'."""
    return F.translate(clean_text(F.translate(clean_text(text), ",$", "")), "_", "")


def parse_money(text) -> tuple[Column, Column]:
    """Yearly pay as decimal(15,2); '$ 1,200.5' and '1__200.50' are 1200.50."""
    return parse_decimal(_money_text(text), 15, 2)


def parse_years(text) -> tuple[Column, Column]:
    """Years of coding as decimal(10,2); the two open-ended answers map to 0.5 and 50."""
    cleaned = clean_text(text)
    lowered = F.lower(cleaned)
    number, overflow = parse_decimal(cleaned, 10, 2)
    value = (F.when(lowered.isin(*LESS_THAN_ONE_YEAR), F.lit(0.5).cast("decimal(10,2)"))
             .when(lowered.isin(*MORE_THAN_FIFTY_YEARS), F.lit(50).cast("decimal(10,2)"))
             .otherwise(number))
    special = lowered.isin(*LESS_THAN_ONE_YEAR, *MORE_THAN_FIFTY_YEARS)
    return value, F.when(special, F.lit(False)).otherwise(overflow)


def parse_id(text) -> tuple[Column, Column]:
    """Respondent id as bigint, with a status of 'ok', 'missing' or 'invalid'."""
    cleaned = clean_text(text)
    valid = cleaned.rlike(ID_SYNTAX)
    value = F.when(valid, F.regexp_replace(cleaned, "_", "").try_cast("bigint"))
    status = (F.when(cleaned.isNull(), F.lit("missing"))
              .when(value.isNotNull(), F.lit("ok"))
              .otherwise(F.lit("invalid")))
    return value, status


# -- staged forms --------------------------------------------------------------------------
# The expression forms above repeat their inner expressions (the parsed value
# feeds both the value and the overflow flag).  The staged forms below add
# each intermediate as a column first, so every regular expression and cast
# runs once per row; the optimizer keeps those projections apart because the
# intermediates are referenced more than once and are not cheap.

def with_decimal(df, text: str, value: str, overflow: str, precision: int, scale: int):
    """Add ``value`` / ``overflow`` columns parsed from the (cleaned) ``text`` column."""
    ok, wide = f"_{value}_ok", f"_{value}_wide"
    df = df.withColumn(ok, F.coalesce(F.col(text).rlike(DECIMAL_SYNTAX), F.lit(False)))
    df = df.withColumn(wide, F.when(F.col(ok), _plain_number(F.col(text)).try_cast(f"decimal(38,{scale})")))
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal(38,{scale})")
    fits = F.col(wide).isNotNull() & (F.abs(F.col(wide)) < limit)
    return (df.withColumn(value, F.when(F.col(ok) & fits, F.col(wide).cast(f"decimal({precision},{scale})")))
            .withColumn(overflow, F.col(ok) & ~fits)
            .drop(ok, wide))


def with_money(df, raw: str, value: str = "salary", overflow: str = "comp_overflow"):
    """Yearly pay from raw text (see ``parse_money``)."""
    tmp = f"_{value}_text"
    df = df.withColumn(tmp, _money_text(raw))
    return with_decimal(df, tmp, value, overflow, 15, 2).drop(tmp)


def with_years(df, raw: str, value: str = "years", overflow: str = "years_overflow"):
    """Years from raw text; the two open-ended answers map to 0.5 and 50."""
    tmp, low, num, over = f"_{value}_text", f"_{value}_low", f"_{value}_num", f"_{value}_over"
    df = df.withColumn(tmp, clean_text(raw)).withColumn(low, F.lower(F.col(tmp)))
    df = with_decimal(df, tmp, num, over, 10, 2)
    lo = F.col(low).isin(*LESS_THAN_ONE_YEAR)
    hi = F.col(low).isin(*MORE_THAN_FIFTY_YEARS)
    return (df.withColumn(value, F.when(lo, F.lit(0.5).cast("decimal(10,2)"))
                          .when(hi, F.lit(50).cast("decimal(10,2)")).otherwise(F.col(num)))
            .withColumn(overflow, F.when(lo | hi, F.lit(False)).otherwise(F.col(over)))
            .drop(tmp, low, num, over))


def with_id(df, raw: str, value: str = "parsed_id", status: str = "id_status"):
    """Respondent id as bigint plus its status ('ok', 'missing', 'invalid')."""
    tmp = f"_{value}_text"
    df = df.withColumn(tmp, clean_text(raw))
    df = df.withColumn(value, F.when(F.col(tmp).rlike(ID_SYNTAX),
                                     F.regexp_replace(tmp, "_", "").try_cast("bigint")))
    return (df.withColumn(status, F.when(F.col(tmp).isNull(), F.lit("missing"))
                          .when(F.col(value).isNotNull(), F.lit("ok")).otherwise(F.lit("invalid")))
            .drop(tmp))
