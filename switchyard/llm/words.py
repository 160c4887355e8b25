"""Words of many texts at once: one pass of array operations over a whole column.

A word is a maximal run of ASCII digits, letters and characters beyond ASCII;
A-Z count as a-z.  Words of one text never run into the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
LETTER = np.zeros(256, bool)
LETTER[128:] = LETTER[ord("0") : ord("9") + 1] = LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1] = True

# Bytes of text that are worked on at a time; a longer text is taken alone.
SLICE_BYTES = 1 << 22


def slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches into parts whose texts, in column ``text``, hold about ``SLICE_BYTES``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def column_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, the start and end of every word in them, and its text's row and start.

    A null text has no words.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    size = int(bounds[-1] - bounds[0])
    body = LOWER[np.frombuffer(data, np.uint8, size, int(bounds[0]))] if size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = LETTER[body]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    opens, closes = bounds[:-1][filled], bounds[1:][filled] - 1
    first[opens], last[closes] = inside[opens], inside[closes]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(bounds, starts, "right") - 1
    return body, starts, ends, row, bounds[:-1]


def cut_out(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of ``body``, which may overlap, as a binary column."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    taken = body[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def spaced_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words joined by single spaces, the start and end of each there, and its text's row."""
    body, starts, ends, row, _ = column_words(column)
    lengths = ends - starts
    places = np.cumsum(lengths + 1) - lengths - 1
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    joined[np.repeat(places, lengths) + within] = body[np.repeat(starts, lengths) + within]
    return joined, places, places + lengths, row


def distinct_spans(spans: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different values of a binary column, and which of them each row holds."""
    coded = spans.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def crc32_matrices(values: pa.Array) -> np.ndarray:
    """Unsigned CRC-32 of every value of a binary column.

    Values of equal length form the rows of one byte matrix, and all their
    checksums advance together, column by column.
    """
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lengths = np.diff(bounds)
    order = np.argsort(lengths, kind="stable")
    sums = np.zeros(len(values), np.uint32)
    steps = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for rows in np.split(order, steps[1:]) if len(order) else []:
        length = int(lengths[rows[0]])
        for part in np.array_split(rows, max(1, len(rows) * length // SLICE_BYTES)):
            matrix = body[bounds[part][:, None] + np.arange(length)]
            crc = np.full(len(part), 0xFFFFFFFF, np.uint32)
            for column in matrix.T:
                crc = CRC_TABLE[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
            sums[part] = ~crc
    return sums


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


CRC_TABLE = _crc_table()
