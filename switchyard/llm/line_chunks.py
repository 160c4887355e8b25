"""Removal of passages of several lines that repeat across a corpus.

A text is cut into chunks of lines where a rolling hash over the last two lines
says so, so a passage is cut alike wherever it stands.  Chunks found again are
cut out whole.  A repeated passage also reaches into chunks that it shares with
other text: there, and where chunks meet, every two neighbouring lines are
looked up, for a passage of two or more lines repeats exactly where they do.
Nothing is cut out unless its bytes equal those of the first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.text import PLACE, SPACE, byte_arrays, mix, span_hashes, span_sums
from switchyard.session import materialize, ship_package


# Lines with words in a chunk on average.
MEAN_LINES = 3


def _chunked_lines(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of the lines with words of a text, and the first and last line of every chunk."""
    breaks = np.flatnonzero(text == 10)
    starts, stops = np.append(0, breaks + 1), np.append(breaks, len(text))
    words = np.append(0, np.cumsum(~SPACE[text]))
    filled = words[stops] > words[starts]
    start, end = starts[filled], stops[filled]
    lines = span_hashes(span_sums(text), start, end)
    rolling = lines * PLACE[0]
    rolling[1:] += lines[:-1] * PLACE[1]
    cut = mix(rolling) % np.uint64(MEAN_LINES) == 0
    cut[:1] = False  # no line before it
    cut[-1:] = True
    last = np.flatnonzero(cut)
    return start, end, np.append(0, last + 1)[: len(last)], last


def line_chunks(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Start, end and 128-bit hash of the chunks of a text; empty lines inside a chunk belong to it."""
    start, end, first, last = _chunked_lines(text)
    return _hashed(text, start[first], end[last])


def _hashed(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    return start, end, [_digest(text[a:b]) for a, b in zip(start.tolist(), end.tolist())]


def _digest(part: np.ndarray | bytes) -> bytes:
    return blake2b(part, digest_size=16).digest()


def _found_again(spans: DataFrame) -> DataFrame:
    """``spans`` with the ``first`` occurrence of their bytes; null for that one and what overlaps it."""
    place = F.struct("chunk_doc", "start", "end", "key")
    repeated = spans.groupBy("key").agg(F.min(place).alias("_first"), F.count("*").alias("n")).filter("n > 1").select("key", "_first")
    later = (F.col("chunk_doc") != F.col("_first.chunk_doc")) | (F.col("start") >= F.col("_first.end"))
    return spans.join(repeated, "key", "left").withColumn("first", F.when(later, F.col("_first"))).drop("_first")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage of two or more lines removed but for its first occurrence.

    The first occurrence is the one in the smallest doc_id, then nearest to the
    start; a copy that overlaps it stays.  Lines without words do not count as
    lines.  Adds ``removed_chunks`` and ``removed_bytes``; all columns and rows
    stay, a null text stays null, and rows without a doc_id are left as they are.
    The added columns replace those of the same name.  Of rows that share a
    doc_id and the text, none loses what only the others repeat.
    """
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c.lower() not in ("removed_chunks", "removed_bytes")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            ids, chunks, inner, pairs, held = [], ([], [], []), [], ([], [], []), []
            for at, text in enumerate(byte_arrays(part.column(1))):
                start, end, first, last = _chunked_lines(text)
                if len(start) < 2:
                    continue
                ids += [at] * len(first)
                for column, values in zip(chunks, _hashed(text, start[first], end[last])):
                    column.extend(values)
                for column, values in zip(pairs, _hashed(text, start[:-1], end[1:])):
                    column.extend(values)
                inner.append(last - first)
                # The pair that leads into the next chunk comes last.
                held.append(last - first + (last < len(start) - 1))
            offsets = np.append(0, np.cumsum(np.concatenate(held))) if held else np.zeros(1)
            neighbours = pa.StructArray.from_arrays([pa.array(pairs[0], pa.int64()), pa.array(pairs[1], pa.int64()), pa.array(pairs[2], pa.binary())], ["start", "end", "key"])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(ids, pa.int64())), pa.array(chunks[0], pa.int64()), pa.array(chunks[1], pa.int64()), pa.array(chunks[2], pa.binary()),
                    pa.array(np.concatenate(inner) if inner else [], pa.int32()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), neighbours),
                ],
                ["chunk_doc", "start", "end", "key", "inner", "pairs"],
            )

    named = docs.select(F.col("doc_id").cast("long").alias("chunk_doc"), F.col("text").cast("string")).filter("chunk_doc is not null")
    chunks = named.mapInArrow(find, "chunk_doc long, start long, end long, key binary, inner int, pairs array<struct<start:long,end:long,key:binary>>")
    chunks = materialize(_found_again(materialize(chunks, "line-chunks")), "found-chunks")
    # A single line is no passage; its chunk counts by the pairs it is part of.
    whole_chunk = F.col("first").isNotNull() & (F.col("inner") > 0)
    open_pairs = F.when(whole_chunk, F.slice("pairs", F.col("inner") + 1, 1)).otherwise(F.col("pairs"))
    pairs = materialize(chunks.select("chunk_doc", F.explode(open_pairs).alias("pair")).select("chunk_doc", "pair.*"), "line-pairs")
    span = ["chunk_doc", "start", "key", "first"]
    later = materialize(chunks.filter(whole_chunk).select(*span).union(_found_again(pairs).filter("first is not null").select(*span)), "repeated-lines")

    whole = docs.select(F.struct(*(F.col(c) for c in columns if c != "text")).alias("doc"), F.col("doc_id").cast("long").alias("chunk_doc"), F.col("text").cast("string").alias("body"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            keys, parts = [], []
            for text, spans in zip(byte_arrays(batch.column("body")), batch.column("spans").to_pylist()):
                for span in spans or ():
                    part = text[span["start"] : span["end"]].tobytes()
                    # Rows can share a doc_id.
                    if _digest(part) == span["key"]:
                        keys.append(span["key"])
                        parts.append(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(parts, pa.binary())], ["key", "bytes"])

    firsts = later.select("first.*").groupBy("chunk_doc").agg(F.collect_set(F.struct("start", "end", "key")).alias("spans"))
    # Both passes over the documents take all rows and columns, and so read one shuffle by doc_id.
    originals = whole.join(firsts.hint("merge"), "chunk_doc", "left").mapInArrow(cut_out, "key binary, bytes binary").dropDuplicates(["key"])
    copies = later.join(originals, "key").groupBy("chunk_doc").agg(F.collect_list(F.struct("start", "bytes")).alias("copies"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            texts, counts, lengths = [], [], []
            for body, copies in zip(batch.column("body").to_pylist(), batch.column("copies").to_pylist()):
                raw = (body or "").encode()
                at, kept, count = 0, [], 0
                for copy in sorted(copies or [], key=lambda c: c["start"]):
                    start, end = copy["start"], copy["start"] + len(copy["bytes"])
                    if raw[start:end] != copy["bytes"]:
                        continue
                    if start >= at:
                        kept.append(raw[at:start])
                        count += 1
                    at = max(at, end + (raw[end : end + 1] == b"\n"))
                kept.append(raw[at:])
                left = b"".join(kept)
                texts.append(body if body is None else left.decode())
                counts.append(count)
                lengths.append(len(raw) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(lengths, pa.int64())],
                ["doc", "body", "removed_chunks", "removed_bytes"],
            )

    doc_type = whole.schema["doc"].dataType.simpleString()
    cleaned = whole.join(copies.hint("merge"), "chunk_doc", "left").mapInArrow(
        remove, f"doc {doc_type}, body string, removed_chunks long, removed_bytes long"
    )
    kept = [F.col("body").alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in columns]
    return cleaned.select(*kept, "removed_chunks", "removed_bytes")
