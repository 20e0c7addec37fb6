"""Column expressions shared by the operators (all native Spark expressions)."""

from pollstar.functions.text import (clean_text, strip_spaces, clean_items, space_trimmed_items,
                                     WHITE_SPACE)
from pollstar.functions.numbers import (parse_decimal, parse_money, parse_years, parse_id)

__all__ = ["clean_text", "strip_spaces", "clean_items", "space_trimmed_items", "WHITE_SPACE",
           "parse_decimal", "parse_money", "parse_years", "parse_id",
           ]
