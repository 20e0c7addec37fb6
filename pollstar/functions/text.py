"""Text cleaning expressions.

Two trims exist on purpose: survey fields lose every outer white-space
character, while items of stored ';' lists lose only U+0020 spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters removed from both ends of a field: the Unicode White_Space set
# (tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, the spaces U+2000..U+200A, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space) plus the information separators U+001C..U+001F.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c, null_tokens: tuple[str, ...] = ()) -> Column:
    """Outer white space removed; an empty result (or null) becomes null.

    Inner text, case and Unicode form are kept and 'NA' stays text unless it
    is listed in ``null_tokens`` (answers to treat as missing, compared after
    trimming).
    """
    cleaned = F.nullif(F.trim(_col(c), F.lit(WHITE_SPACE)), F.lit(""))
    if null_tokens:
        cleaned = F.when(~cleaned.isin(*null_tokens), cleaned)
    return cleaned


def strip_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only (tabs and other spaces stay)."""
    return F.trim(_col(c), F.lit(" "))


def clean_items(c, sep: str = ";") -> Column:
    """Split a cleaned list field into cleaned, non-empty items.

    A null or blank field gives an empty list; order and repeats are kept.
    """
    items = F.split(clean_text(c), _literal_regex(sep))
    cleaned = F.transform(items, lambda x: clean_text(x))
    return F.coalesce(F.filter(cleaned, lambda x: x.isNotNull()), F.array().cast("array<string>"))


def space_trimmed_items(c, sep: str = ";") -> Column:
    """Items of a stored list, each stripped of U+0020 spaces, empty ones dropped.

    A null list gives null (so an ``explode`` yields no rows for it).
    """
    items = F.transform(F.split(_col(c), _literal_regex(sep)), lambda x: strip_spaces(x))
    return F.filter(items, lambda x: x != F.lit(""))


def _literal_regex(sep: str) -> str:
    specials = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in sep)
