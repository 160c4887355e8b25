"""Texts as byte arrays inside Spark tasks: words, word hashes and distinct word windows.

Spark partitions the documents; these helpers work on one document of an Arrow
batch at a time, with array operations over its UTF-8 bytes.  A word is a
maximal run of bytes other than space, tab and the line breaks 0x0A to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 5

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20240601)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
PLACE = _rng.integers(1, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the hash base and of its inverse, grown to the longest text met."""

    up = _powers(BASE, 1 << 16)
    down = _powers(BASE_INVERSE, 1 << 16)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = 1 << int(n - 1).bit_length()
            cls.up, cls.down = _powers(BASE, size), _powers(BASE_INVERSE, size)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def byte_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text in a column; a null text is empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1].tolist()
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for start, end in zip(bounds, bounds[1:]):
        yield values[start:end]


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a text."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~SPACE[text]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_sums(text: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` reads the hash of any span."""
    up, _ = _Tables.reach(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values[text] * up[: len(text)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of a text; equal bytes give equal hashes."""
    _, down = _Tables.reach(len(sums))
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths)


def word_hashes(text: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One hash per word, in order; ``fold_case`` reads A-Z as a-z."""
    starts, ends = word_bounds(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    return span_hashes(span_sums(text, FOLDED_VALUES if fold_case else BYTE_VALUES), starts, ends)


def window_hashes(words: np.ndarray) -> np.ndarray:
    """One hash per window of five words; a shorter text is a single window, no words give none."""
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64)
    if n < WINDOW:
        return mix((words * PLACE[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
    total = words[: n - WINDOW + 1] * PLACE[0]
    for i in range(1, WINDOW):
        total += words[i : n - WINDOW + 1 + i] * PLACE[i]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
