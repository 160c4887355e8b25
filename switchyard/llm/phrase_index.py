"""Removal spans for training texts that contain phrases of a test set.

Every task indexes its share of the texts: the words' Burrows-Wheeler transform
in a wavelet matrix, with sampled suffix positions.  All phrases are looked up
in an index at once by backward search, and their places are merged into spans.
Only stretches of words that the test set has too are indexed, since no phrase
can stand elsewhere.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.words import column_words, crc32_matrices, cut_out, distinct_spans, slices, spaced_words
from switchyard.session import materialize, ship_package

# Words and texts after which an index is closed.
INDEX_WORDS, INDEX_TEXTS = 1 << 20, 1 << 16
# Phrases that are looked up, and sent to the tasks, at a time.
PHRASE_BLOCK = 50_000
# Every so many positions of a suffix are kept.
SAMPLE = 8
# Bits of the map of words that the test set has; a chance hit only adds words to an index.
KNOWN_BITS = 1 << 22


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the compared length."""
    n, step = len(symbols), 1
    _, rank = np.unique(symbols, return_inverse=True)
    order = np.argsort(rank, kind="stable")
    while rank.max(initial=-1) < n - 1:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        step *= 2
    return order


def build_index(codes: np.ndarray) -> dict[str, np.ndarray]:
    """Index a sequence of word codes from 1 in which every stretch ends with a 0."""
    gaps = np.cumsum(codes == 0)
    order = suffix_order(np.where(codes == 0, gaps - 1, codes + gaps[-1]))
    turned = codes[order - 1]
    begins = np.append(True, codes[:-1] == 0)  # no step leads further back from there
    kept = begins[order] | (order % SAMPLE == 0)
    levels = []
    for bit in range(int(codes.max(initial=0)).bit_length() - 1, -1, -1):
        ones = (turned >> bit & 1).astype(bool)
        levels.append(np.packbits(ones))
        turned = np.concatenate([turned[~ones], turned[ones]])
    return {"counts": np.bincount(codes), "levels": np.array(levels), "kept": np.packbits(kept), "places": order[kept]}


class Searcher:
    """Finds phrases in an index."""

    def __init__(self, counts: np.ndarray, levels: np.ndarray, kept: np.ndarray, places: np.ndarray):
        n = int(counts.sum())
        bits = lambda packed: np.append(0, np.cumsum(np.unpackbits(packed, count=n), dtype=np.int64))
        self.levels = [(len(levels) - 1 - i, bits(packed)) for i, packed in enumerate(levels)]
        self.kept, self.places = bits(kept), places
        self.before = np.append(0, np.cumsum(counts))
        self.first = self._trace(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _trace(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones in self.levels:
            up = ones[at]
            at = np.where(code >> bit & 1, len(ones) - 1 - ones[-1] + up, at - up)
        return at

    def _back(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes stand that have ``code`` before those above row ``at``."""
        return self.before[code] + self._trace(code, at) - self.first[code]

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (excluded) of the suffixes that begin with each phrase, a row of codes."""
        low, high = self.before[phrases[:, -1]], self.before[phrases[:, -1] + 1]
        for code in phrases.T[-2::-1]:
            low, high = self._back(code, low), self._back(code, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, by stepping back in the text to a kept one."""
        found, open_, at, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), rows, 0
        while len(open_):
            kept = self.kept[at + 1] > self.kept[at]
            found[open_[kept]] = self.places[self.kept[at[kept]]] + steps
            open_, at, steps = open_[~kept], at[~kept], steps + 1
            code, down = np.zeros(len(at), np.int64), at
            for bit, ones in self.levels:
                one = ones[down + 1] > ones[down]
                code |= one.astype(np.int64) << bit
                down = np.where(one, len(ones) - 1 - ones[-1] + ones[down], down - ones[down])
            at = self.before[code] + down - self.first[code]
        return found


def phrases_of(items: DataFrame, window: int) -> DataFrame:
    """item_id and ``phrase`` for every run of ``window`` words of the items; a shorter item is one phrase."""
    ship_package(items.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            body, starts, ends, row = spaced_words(batch.column(1))
            size = np.bincount(row, minlength=len(batch))
            number = np.arange(len(row)) - (np.cumsum(size) - size)[row]
            first = np.flatnonzero(number <= np.maximum(size[row] - window, 0))
            last = first + np.minimum(size[row[first]], window) - 1
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[first])), cut_out(body, starts[first], ends[last]).cast(pa.binary())], ["item_id", "phrase"])

    return items.select("item_id", F.col("text").cast("string")).mapInArrow(read, f"item_id {dict(items.dtypes)['item_id']}, phrase binary")


def _known_words(phrases: DataFrame) -> np.ndarray:
    """Packed bits for the checksums of all words of the phrases."""
    words = phrases.select(F.explode(F.split(F.col("phrase").cast("string"), " ")).alias("word"))
    slots = words.select((F.crc32("word") % KNOWN_BITS + 1).alias("slot"))
    maps = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    known = np.zeros(KNOWN_BITS // 8, np.uint8)
    for part, bits in maps.collect():
        known[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return known


def index_texts(docs: DataFrame, known: np.ndarray, shortest: int) -> DataFrame:
    """Indexes over the stretches of at least ``shortest`` known words.

    Each row has the doc_id and number of words of its texts, in order, and the
    saved arrays of an index over them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value, bitorder="little").astype(bool)
        ids, sizes, parts, texts, words = [], [], [], 0, 0

        def index() -> pa.RecordBatch:
            different, code = distinct_spans(pa.chunked_array([p[0] for p in parts]).combine_chunks())
            place = np.concatenate([p[1] for p in parts], axis=1)  # text, word number, start, end
            closes = np.append((np.diff(place[0]) != 0) | (np.diff(place[1]) != 1), True)[: len(code)]
            at = np.arange(len(code)) + np.cumsum(closes) - closes
            codes = np.zeros(len(code) + int(closes.sum()), np.int64)
            codes[at] = code + 1
            lengths = pc.binary_length(different).to_numpy(zero_copy_only=False)
            letters = np.frombuffer(b"".join(different.to_pylist()), np.uint8)
            file = io.BytesIO()
            np.savez(file, at=at, place=place, lengths=lengths, letters=letters, **(build_index(codes) if len(codes) else {}))
            doc_ids = pa.chunked_array(ids).combine_chunks()
            lists = [pa.ListArray.from_arrays([0, texts], c) for c in (doc_ids, pa.array(np.concatenate(sizes), pa.int64()))]
            return pa.RecordBatch.from_arrays([*lists, pa.array([file.getvalue()], pa.binary())], ["doc_ids", "sizes", "index"])

        for batch in slices(batches, 1):
            body, starts, ends, row, opens = column_words(batch.column(1))
            different, which = distinct_spans(cut_out(body, starts, ends))
            size = np.bincount(row, minlength=len(batch))
            has = bits[crc32_matrices(different) % np.uint32(KNOWN_BITS)][which]
            stretch = np.cumsum(np.append(True, (np.diff(row) != 0) | (np.diff(has) != 0))[: len(row)])
            keep = np.flatnonzero(has & (np.bincount(stretch)[stretch] >= shortest))
            number = keep - (np.cumsum(size) - size)[row[keep]]
            place = np.stack([row[keep] + texts, number, starts[keep] - opens[row[keep]], ends[keep] - opens[row[keep]]])
            parts.append((cut_out(body, starts[keep], ends[keep]), place))
            ids.append(batch.column(0))
            sizes.append(size)
            texts, words = texts + len(batch), words + len(keep)
            if words >= INDEX_WORDS or texts >= INDEX_TEXTS:
                yield index()
                ids, sizes, parts, texts, words = [], [], [], 0, 0
        if texts:
            yield index()

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(build, f"doc_ids array<{kind}>, sizes array<long>, index binary")


def _search(indexes: DataFrame, numbers: np.ndarray, phrases: list[bytes]) -> DataFrame:
    """Per text with any of the phrases: its index and row there, the covered spans and the phrases' numbers."""
    words, code = np.unique(np.array([w for p in phrases for w in p.split(b" ")], object), return_inverse=True)
    sizes = np.array([p.count(b" ") + 1 for p in phrases])
    shared = indexes.sparkSession.sparkContext.broadcast((numbers, words.tolist(), code, sizes))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, words, code, sizes = shared.value
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for name, saved in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = np.load(io.BytesIO(saved.as_buffer()))
                if "counts" not in file:
                    continue
                searcher = Searcher(*(file[c] for c in ("counts", "levels", "kept", "places")))
                at, place = file["at"], file["place"]
                ends = np.cumsum(file["lengths"])
                own = pc.index_in(pa.array(words, pa.large_binary()), cut_out(file["letters"], ends - file["lengths"], ends))
                own = pc.fill_null(own, -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
                covers, hits = np.zeros(len(place[0]) + 1, np.int64), []
                for size in np.unique(sizes):
                    asked = np.flatnonzero(sizes == size)
                    coded = own[code[starts[asked][:, None] + np.arange(size)]]
                    asked, coded = asked[coded.all(axis=1)], coded[coded.all(axis=1)]
                    low, high = searcher.ranges(coded)
                    found = np.maximum(high - low, 0)
                    rows = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
                    first = np.searchsorted(at, searcher.locate(rows))
                    np.add.at(covers, first, 1)
                    np.add.at(covers, first + size, -1)
                    hits.append(np.stack([place[0][first], np.repeat(numbers[asked], found)]))
                inside = np.cumsum(covers[:-1]) > 0
                joins = np.append(False, (np.diff(place[0]) == 0) & (np.diff(place[1]) == 1) & inside[:-1])
                opens = np.flatnonzero(inside & ~joins)
                closes = np.flatnonzero(inside & ~np.append(joins[1:] & inside[1:], False))
                spans = [{"word": w, "words": n, "start": s, "end": e} for w, n, s, e in zip(*(x.tolist() for x in (place[1][opens], closes - opens + 1, place[2][opens], place[3][closes])))]
                text, cut = np.unique(place[0][opens], return_index=True)
                of, phrase = np.unique(np.concatenate(hits, axis=1), axis=1) if hits else np.zeros((2, 0), np.int64)
                by_text = lambda values, cuts: [values[a:b] for a, b in zip(cuts, [*cuts[1:], len(values)])]
                columns = [by_text(spans, cut.tolist()), by_text(phrase.tolist(), np.searchsorted(of, text).tolist())]
                kinds = [pa.list_(pa.struct([("word", pa.int64()), ("words", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(text), pa.int64()), pa.array(text, pa.int64()), *map(pa.array, columns, kinds)], ["shard", "row", "spans", "phrases"]
                )

    return indexes.select("shard", "index").mapInArrow(look, f"shard long, row long, spans {SPANS}, phrases array<long>")


SPANS = "array<struct<word:long,words:long,start:long,end:long>>"


def _merged(spans: str) -> str:
    """SQL for sorted spans with those that overlap or touch, word by word, made one."""
    joined = "named_struct('word', m.word, 'words', greatest(m.words, s.word + s.words - m.word), 'start', m.start, 'end', greatest(m.end, s.end))"
    last = f"transform(slice(done, -1, 1), m -> {joined})"
    return f"""aggregate(array_sort({spans}), cast(array() as {SPANS}), (done, s) ->
        if(size(done) > 0 and s.word <= element_at(done, -1).word + element_at(done, -1).words,
           concat(slice(done, 1, size(done) - 1), {last}), concat(done, array(s))))"""


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 10, phrase_block: int = PHRASE_BLOCK) -> DataFrame:
    """Where the texts of ``docs`` repeat ``window`` consecutive words of ``items``.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  A shorter item counts when all its words occur in a row.  Returns
    per row of ``docs``: doc_id, ``n_words``, ``spans`` (merged, in order: first
    ``word`` and number of ``words``, ``start`` and ``end`` in the text's UTF-8
    bytes) and ``items`` (the different item_ids found).  A null text has no
    words; rows that share a doc_id are searched on their own; an item without
    an id marks spans but is not listed.

    Phrases reach the tasks in blocks of about ``phrase_block``, so neither
    side has to be small; the indexes are written once and serve all blocks.
    """
    found = materialize(phrases_of(items, window), "item-phrases")
    different = materialize(found.select("phrase").distinct().withColumn("number", F.monotonically_increasing_id()), "phrases")
    sizes = different.agg(F.count("*"), F.min(F.size(F.split(F.col("phrase").cast("string"), " ")))).first()
    indexes = index_texts(docs, _known_words(different), sizes[1] or window).withColumn("shard", F.monotonically_increasing_id())
    indexes = materialize(indexes, "phrase-indexes")
    blocks = sizes[0] // phrase_block + 1
    hits = None
    for block in range(blocks):
        rows = different.filter(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block).collect()
        part = _search(indexes, np.array([r.number for r in rows], np.int64), [bytes(r.phrase) for r in rows])
        hits = part if hits is None else hits.union(part)
    hits = materialize(hits, "phrase-places")

    named = different.join(found, "phrase").select("number", "item_id").distinct()
    listed = hits.select("shard", "row", F.explode("phrases").alias("number")).join(named, "number").groupBy("shard", "row").agg(F.collect_set("item_id").alias("items"))
    spans = hits.groupBy("shard", "row").agg(F.expr(_merged("flatten(collect_list(spans))")).alias("spans"))
    texts = indexes.select("shard", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("row", "text"))
    texts = texts.select("shard", F.col("row").cast("long"), F.col("text.doc_ids").alias("doc_id"), F.col("text.sizes").alias("n_words"))
    joined = texts.join(spans, ["shard", "row"], "left").join(listed, ["shard", "row"], "left")
    kind = dict(items.dtypes)["item_id"]
    return joined.select("doc_id", "n_words", F.coalesce("spans", F.expr(f"cast(array() as {SPANS})")).alias("spans"), F.coalesce("items", F.expr(f"cast(array() as array<{kind}>)")).alias("items"))
