"""Find credentials in whole texts.

An Aho-Corasick automaton over the fixed beginnings of all credential forms
runs once over a text.  Regular expressions are tried only at its hits,
anchored there.  Forms that carry a checksum are reported only if it is right.
Runs of hexadecimal digits have no fixed beginning and are searched directly.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
#: Tokens of 30 random characters and their CRC-32 in six base-62 digits.
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_CHECKED_STARTS = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
                   "npm_": "npm"}


def checksum(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits."""
    n, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = _BASE62[d] + digits
    return digits


def _lowered(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def scanner() -> Callable[[str | None], list[tuple[int, int, str]]]:
    """A function from a text to its (start, end, kind) spans in order; code points, end exclusive."""
    keywords = ahocorasick.Automaton()
    for word in _ASSIGN_WORDS:
        keywords.add_word(word, ("assign", len(word)))
    for start, kind in {"akia": "access", **_CHECKED_STARTS}.items():
        keywords.add_word(start, (kind, len(start)))
    keywords.make_automaton()

    def scan(text: str | None) -> list[tuple[int, int, str]]:
        if not text:
            return []
        spans = [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
        free = {"assign": 0, "access": 0}  # matches of one kind do not overlap
        for last, (kind, length) in keywords.iter(_lowered(text)):
            start = last + 1 - length
            if kind in free:
                if start < free[kind]:
                    continue
                m = (_ASSIGN if kind == "assign" else _ACCESS).match(text, start)
                if m:
                    free[kind] = m.end()
                    if len(m[2]) >= 8 if kind == "assign" else m.end() - start >= 16:
                        spans.append((start, m.end(), kind))
            else:
                m = _CHECKED.match(text, start)
                if m and checksum(m[1]) == m[2]:
                    spans.append((start, m.end(), kind))
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))

    return scan


@F.pandas_udf(ArrayType(StructType().add("start", "integer").add("end", "integer").add("kind", "string")))
def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    scan = scanner()
    for batch in texts:
        yield pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in scan(t)] for t in batch], dtype=object)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and spans: the credentials of each document, in order of their start.

    Null and empty texts have none; repeated rows are scanned each; other
    columns are ignored.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), _spans(F.col(text)).alias("spans"))
