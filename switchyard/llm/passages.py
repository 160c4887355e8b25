"""Removal of passages that repeat byte for byte across documents, from merged suffix runs.

A suffix is sorted only where it can matter.  Every passage of the asked length
holds an anchor, the byte string in it whose hash is smallest, so two copies of
a passage share an anchor.  Anchors whose whole surroundings also stand in an
earlier document are settled by a grouped minimum.  For the other shared anchors
each task sorts the suffixes that start there and sends them on as front-coded
runs; a loser tree merges the runs and never compares again a prefix that is
known to be common.  The merged common-prefix lengths then tell which passages
around an anchor are in an earlier document too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.text import BASE, byte_arrays, mix, span_hashes, span_sums
from switchyard.session import materialize, ship_package

LENGTH = 50
ANCHOR = 16
# An anchor can start at any of these offsets in a passage.
SHIFTS = LENGTH - ANCHOR + 1
# Suffixes merged together on average.
MERGED = 50_000


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[reach:], values[:-reach])
        reach *= 2
    return pick(values[width - reach :], values[: len(values) - width + reach]) if width > reach else values


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors of a text, their hashes, and the hashes of their surroundings."""
    n = len(text)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = span_sums(text)
    starts = np.arange(n - ANCHOR + 1)
    grams = span_hashes(sums, starts, starts + ANCHOR)
    least = _slide(grams, SHIFTS, np.minimum)
    padded = np.zeros(len(least) + 2 * (SHIFTS - 1), np.uint64)
    padded[SHIFTS - 1 : SHIFTS - 1 + len(least)] = least
    at = np.flatnonzero(_slide(padded, SHIFTS, np.maximum) == grams)
    left, right = np.maximum(at - SHIFTS + 1, 0), np.minimum(at + LENGTH, n)
    around = mix(span_hashes(sums, left, right) + (at - left).astype(np.uint64))
    return at, grams[at].astype(np.int64), around.astype(np.int64)


def front_code(suffixes: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Of sorted strings: the prefix lengths shared with the string before, the rest of each, and its length."""
    shared, rests, before = [], [], b""
    for suffix in suffixes:
        n = common_prefix(before, suffix, 0)
        shared.append(n)
        rests.append(suffix[n:])
        before = suffix
    return shared, b"".join(rests), [len(r) for r in rests]


def common_prefix(one: bytes, other: bytes, known: int) -> int:
    """Length of the common prefix of two strings that are known to share ``known`` bytes."""
    most = min(len(one), len(other))
    if one[known:most] == other[known:most]:
        return most
    while one[known] == other[known]:
        known += 1
    return known


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings, each given with its shared prefix lengths.

    Yields run, position in the run, and the prefix length shared with the
    string yielded before.  Every contender knows how much it shares with the
    last winner: who shares more comes first, and only equals are compared,
    from there on.
    """
    k = len(runs)
    size = 1 << max(k - 1, 0).bit_length()
    head, shared = [0] * k + [-1] * (size - k), [0] * size
    now: list[bytes | None] = [run[1][0] if run[1] else None for run in runs] + [None] * (size - k)

    def play(a: int, b: int) -> tuple[int, int]:
        one, other = now[a], now[b]
        if other is None or one is None:
            return (b, a) if one is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(one, other, shared[a])
        if n == len(one) or (n < len(other) and one[n] < other[n]):
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    winners, losers = [*[0] * size, *range(size)], [0] * size
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while now[winner] is not None:
        yield winner, head[winner], shared[winner]
        lengths, strings = runs[winner]
        head[winner] += 1
        at = head[winner]
        now[winner], shared[winner] = (strings[at], lengths[at]) if at < len(strings) else (None, 0)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def covered_passages(doc: np.ndarray, right: np.ndarray, shared: np.ndarray, before: np.ndarray, n_before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of suffixes in sorted order: the longest and shortest way back at which a passage starts that an earlier document has.

    ``right`` is the length of each suffix, ``shared`` the prefix it shares with
    the one before, ``before`` the SHIFTS - 1 bytes ahead of it (nearest first)
    and ``n_before`` how many of them there are.  Both results are -1 if no
    passage around the anchor is covered.
    """
    far, near = np.full(len(doc), -1), np.full(len(doc), -1)
    left = np.zeros(len(doc), np.uint64)
    for back in range(SHIFTS):
        if back:
            left = mix(left * np.uint64(BASE) + before[:, back - 1].astype(np.uint64) + np.uint64(1))
        fits = np.flatnonzero((right >= LENGTH - back) & (n_before >= back))
        group = np.cumsum(shared < LENGTH - back)[fits]
        order = np.lexsort((doc[fits], left[fits], group))
        fits = fits[order]
        new = np.ones(len(fits), bool)
        new[1:] = (group[order][1:] != group[order][:-1]) | (left[fits][1:] != left[fits][:-1])
        first = doc[fits][np.maximum.accumulate(np.where(new, np.arange(len(fits)), 0))]
        hit = fits[doc[fits] > first]
        far[hit] = back
        near[hit[near[hit] < 0]] = back
    return far, near


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut out every byte in a 50-byte string that also starts in a document with a smaller doc_id.

    Texts are compared as UTF-8 bytes as they came in, whatever is cut from
    them.  Returns per row of ``docs`` (doc_id, text): doc_id, ``n_bytes``,
    ``spans`` (the maximal cut runs, start and end) and ``kept`` (the bytes left,
    which may end within a character).  A null text is empty; rows without a
    doc_id are left whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                found = [np.unique(np.stack(anchors(text)[1:]), axis=1) if len(text) >= LENGTH else np.zeros((2, 0), np.int64) for text in byte_arrays(part.column(1))]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [f.shape[1] for f in found])))
                grams, around = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(grams), pa.array(around)], ["doc_id", "gram", "around"])

    marks = texts.filter("doc_id is not null").mapInArrow(mark, "doc_id long, gram long, around long")
    alike, anchor = Window.partitionBy("gram", "around"), Window.partitionBy("gram")
    marks = marks.repartition("gram").select(
        "doc_id",
        "around",
        (F.col("doc_id") > F.min("doc_id").over(alike)).alias("settled"),
        (F.min("around").over(anchor) != F.max("around").over(anchor)).alias("varied"),
    )
    told = marks.filter("settled or varied").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("settled"), F.col("around"))).alias("settled"),
        F.collect_list(F.when(~F.col("settled"), F.col("around"))).alias("open"),
    )
    told = materialize(told, "shared-anchors")
    parts = (told.agg(F.sum(F.size("open"))).first()[0] or 0) // MERGED + 1
    # Both passes over the texts read one shuffle by doc_id.
    joined = texts.join(told.hint("merge"), "doc_id", "left")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[int, list[tuple]] = {}
            for doc, text, wanted in zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1)), batch.column("open")):
                if not wanted.is_valid or not len(wanted):
                    continue
                at, grams, around = anchors(text)
                for i in np.flatnonzero(np.isin(around, np.array(wanted.values))).tolist():
                    p = int(at[i])
                    ahead = text[max(p - SHIFTS + 1, 0) : p].tobytes()
                    rows.setdefault(int(grams[i]) % parts, []).append((text[p : p + LENGTH].tobytes(), ahead, doc, p))
            out = []
            for part, items in rows.items():
                items.sort()
                shared, rest, lengths = front_code([s for s, *_ in items])
                out.append((part, shared, lengths, rest, [a for _, a, *_ in items], [d for *_, d, _ in items], [p for *_, p in items]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), runs_schema)], schema=runs_schema)

    runs_schema = pa.schema(
        [("part", pa.int64()), ("shared", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int32())), ("rest", pa.binary())]
        + [("ahead", pa.list_(pa.binary())), ("doc", pa.list_(pa.int64())), ("at", pa.list_(pa.int64()))]
    )
    runs = joined.mapInArrow(
        send, "part long, shared array<int>, lengths array<int>, rest binary, ahead array<binary>, doc array<long>, at array<long>"
    )

    def settle(rows: list[dict]) -> pa.RecordBatch:
        merged = []
        for row in rows:
            strings, before, at = [], b"", 0
            for n, length in zip(row["shared"], row["lengths"]):
                before = before[:n] + row["rest"][at : at + length]
                at += length
                strings.append(before)
            merged.append((row["shared"], strings))
        order = list(merge_runs(merged))
        doc = np.array([rows[r]["doc"][i] for r, i, _ in order])
        at = np.array([rows[r]["at"][i] for r, i, _ in order])
        right = np.array([len(merged[r][1][i]) for r, i, _ in order])
        ahead = [rows[r]["ahead"][i] for r, i, _ in order]
        before = np.frombuffer(b"".join(a[::-1].ljust(SHIFTS - 1, b"\0") for a in ahead), np.uint8).reshape(-1, SHIFTS - 1)
        far, near = covered_passages(doc, right, np.array([s for *_, s in order]), before, np.array([len(a) for a in ahead]))
        hit = far >= 0
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[hit]), pa.array(at[hit] - far[hit]), pa.array(at[hit] - near[hit] + LENGTH)], ["doc_id", "start", "end"]
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if rows and rows[0]["part"] != row["part"]:
                    yield settle(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield settle(rows)

    found = runs.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "doc_id long, start long, end long")
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs_out, kept = [], [], []
            for text, settled, found in zip(byte_arrays(batch.column(1)), batch.column("settled"), batch.column("found").to_pylist()):
                edges = np.zeros(len(text) + 1, np.int64)
                if settled.is_valid and len(settled):
                    at, _, around = anchors(text)
                    at = at[np.isin(around, np.array(settled.values))]
                    np.add.at(edges, np.maximum(at - SHIFTS + 1, 0), 1)
                    np.add.at(edges, np.minimum(at + LENGTH, len(text)), -1)
                for span in found or ():
                    if span["end"] <= len(text):
                        edges[span["start"]] += 1
                        edges[span["end"]] -= 1
                gone = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0))
                sizes.append(len(text))
                runs_out.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
                kept.append(text[~gone[:-1]].tobytes())
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs_out, span_type), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    return joined.join(spans.hint("merge"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
