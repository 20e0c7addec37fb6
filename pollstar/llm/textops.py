"""Whole-text word and shingle hashes in NumPy, for use inside tasks.

Texts are handled as UTF-8 bytes.  A word class is a table of 256 flags; both
classes below keep every byte of a multi-byte character, so words never split
inside one.  Hashes are 64 bits wide and the same in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words between ASCII white space (tab to carriage return, and space).
SPACED = np.ones(256, dtype=bool)
SPACED[9:14] = False
SPACED[32] = False

#: Words of ASCII digits, lower-case ASCII letters and any other character outside ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = True
ALNUM[97:123] = True
ALNUM[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def powers(n: int, way: str = "up") -> np.ndarray:
    """The first ``n`` powers of the hash base ("up") or of its inverse ("down"), modulo 2^64."""
    if len(_powers[way]) < n:
        size = 1 << int(n - 1).bit_length()
        steps = np.full(size, _BASE if way == "up" else _INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


def utf8(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; null counts as empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hashes: entry ``i`` covers the first ``i`` bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``[start, end)``, equal for equal bytes."""
    raw = (prefix[ends] - prefix[starts]) * powers(len(prefix), "down")[starts]
    return mix(raw ^ ((ends - starts).astype(np.uint64) * _U(0xD6E8FEB86659FD93)))


def word_spans(data: np.ndarray, word_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words of (lower-cased) bytes."""
    flags = np.zeros(len(data) + 2, dtype=np.int8)
    flags[1:-1] = word_class[data]
    edges = np.flatnonzero(np.diff(flags))
    return edges[0::2], edges[1::2]


def word_hashes(text: str | None, word_class: np.ndarray) -> np.ndarray:
    """One hash per word, A-Z lower-cased."""
    data = LOWER[utf8(text)]
    starts, ends = word_spans(data, word_class)
    return span_hashes(prefix_hashes(data), starts, ends)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every ``k`` consecutive words; a shorter sequence counts as one shingle."""
    if len(words) == 0:
        return words
    k_here = min(k, len(words))
    n = len(words) - k_here + 1
    out = np.full(n, k_here, dtype=np.uint64)
    for j in range(k_here):
        out = mix(out * _U(_BASE) + words[j:j + n])
    return out


def by_document(rows_of: Callable[..., tuple[np.ndarray, ...]], columns: list[str], at_once: int = 500_000) -> Callable:
    """A ``mapInPandas`` function that calls ``rows_of`` with each input row and gathers the columns it returns."""
    def gathered(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        return pd.DataFrame({name: np.concatenate(values) for name, values in zip(columns, zip(*parts, strict=True), strict=True)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, n = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                parts.append(rows_of(*row))
                n += len(parts[-1][0])
                if n >= at_once:
                    yield gathered(parts)
                    parts, n = [], 0
        if n:
            yield gathered(parts)

    return run
