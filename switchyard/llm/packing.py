"""Packing tokenized documents into training sequences by linear grouping.

Documents become token pieces of at most one sequence length.  The piece table
is dealt into packing groups of a bounded number of pieces, and every group is
packed on its own: long lengths are rounded up within groups of equal
cardinality, so that only a few sizes remain; configurations of those sizes
that fill a sequence best are found by dynamic programming and used as often
as the counts allow; real pieces take the places of the rounded ones; short
pieces then go where they fit best.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.session import materialize, ship_package

SEQUENCE = 2048
# Pieces packed together; a group costs at most a few partly filled sequences.
GROUP_PIECES = 1 << 17
# Distinct sizes that long pieces are rounded up to.
SIZES = 256
# Pieces over this share of a sequence are long.
LONG = 1 / 4
# Words whose ids a worker keeps; the table starts afresh beyond it.
CACHED_WORDS = 600_000
PUNCTUATION = ".,!?;:|%$*&#"

_words: dict[str, dict[str, bytes]] = {}
_tokenizers: dict[str, tuple] = {}


def encode(texts: list[str], tokenizer_file: str) -> list[bytes]:
    """Token ids of each text as little-endian 32-bit integers.

    The vocabulary is lower case, drops white space and never merges across
    it, so ids are looked up per word and only new words reach the tokenizer.
    """
    if tokenizer_file not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        _tokenizers[tokenizer_file], _words[tokenizer_file] = (tokenizer, tokenizer.model), {}
    known = _words[tokenizer_file]
    out = []
    for text in texts:
        # A final sigma lowers by its context, and "<|" may begin a special token; such texts stay as they are.
        words = (text if "\u03a3" in text or "<|" in text else text.lower()).replace("\n", " ").split(" ")
        try:
            out.append(b"".join(map(known.__getitem__, words)))
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            _learn({w for w in words if w not in known}, known, *_tokenizers[tokenizer_file])
            out.append(b"".join(map(known.__getitem__, words)))
    return out


def _learn(words: set[str], known: dict[str, bytes], tokenizer, model) -> None:
    """Add the ids of new words; trailing punctuation is a token of its own, so it is looked up apart."""
    packed = lambda ids: struct.pack(f"<{len(ids)}I", *ids)
    stems = {w: w.rstrip(PUNCTUATION) for w in words}
    letters = {s for s in stems.values() if s.isalpha() and s not in known}
    tails = {t for w, s in stems.items() if s.isalpha() and (t := w[len(s) :]) not in known}
    plain = [s for s in letters if s.isascii() and s.islower()]
    known.update((s, packed([t.id for t in model.tokenize(s)])) for s in plain)
    rest = (letters - set(plain)) | tails | {w for w, s in stems.items() if not s.isalpha()}
    known.update((w, packed(tokenizer.encode(w, add_special_tokens=False).ids)) for w in rest)
    known.update((w, known[s] + known[w[len(s) :]]) for w, s in stems.items() if s.isalpha())


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the checksum of its ids.

    A document is its ids followed by ``end_id``; a null or empty text is that
    id alone.  Only documents longer than a sequence are cut.  ``with_ids``
    adds the ids themselves as packed 32-bit integers.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()
    kind = dict(docs.dtypes)["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), encode([t or "" for t in batch.column(1).to_pylist()], tokenizer_file)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at : at + 4 * sequence]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else [])))
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names[: 5 + with_ids])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, schema)


def configurations(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which mix of sizes: (copies of each size, sequences of that mix).

    ``sizes`` descend.  Each round fixes the largest size left, finds by dynamic
    programming over the copies left the mix that fills the rest best, and uses
    it until one of its sizes runs out.
    """
    left, found = counts.copy(), []
    while left.any():
        first = int(np.flatnonzero(left)[0])
        rest = room - int(sizes[first])
        left[first] -= 1
        # last[s]: the size that first made the sum s reachable; sizes are tried from large to small.
        reach = np.zeros(rest + 1, bool)
        reach[0] = True
        last = np.full(rest + 1, -1)
        for i in np.flatnonzero(left * (sizes <= rest)):
            size = int(sizes[i])
            for _ in range(min(int(left[i]), rest // size)):
                new = np.zeros_like(reach)
                new[size:] = reach[:-size]
                new &= ~reach
                if not new.any():
                    break
                last[new] = i
                reach |= new
            if reach[rest]:
                break
        total = int(np.flatnonzero(reach)[-1])
        mix = np.zeros(len(sizes), np.int64)
        while total:
            mix[last[total]] += 1
            total -= int(sizes[last[total]])
        left[first] += 1
        mix[first] += 1
        used = mix > 0
        times = int((left[used] // mix[used]).min())
        left -= mix * times
        found.append((mix, times))
    return found


def pack(lengths: np.ndarray, room: int = SEQUENCE, sizes: int = SIZES) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length; every length is between 1 and ``room``."""
    n = len(lengths)
    sequence, offset = np.zeros(n, np.int64), np.zeros(n, np.int64)
    order = np.argsort(-lengths, kind="stable")
    n_long = int((lengths > room * LONG).sum())
    long, short = order[:n_long], order[n_long:]
    fill: list[int] = []
    if n_long:
        width = -(-n_long // sizes)
        groups = [long[i : i + width] for i in range(0, n_long, width)]
        rounded = np.array([lengths[g[0]] for g in groups])
        members = [iter(g.tolist()) for g in groups]
        for mix, times in configurations(rounded, np.array([len(g) for g in groups]), room):
            parts = np.repeat(np.arange(len(groups)), mix).tolist()
            for _ in range(times):
                at = 0
                for group in parts:
                    item = next(members[group])
                    sequence[item], offset[item] = len(fill), at
                    at += int(lengths[item])
                fill.append(at)
    # Sequences by the room they have left.
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    for number, at in enumerate(fill):
        by_room[room - at].append(number)
    open_rooms = np.array([bool(x) for x in by_room])
    for item in short.tolist():
        size = int(lengths[item])
        fits = int(open_rooms[size:].argmax()) + size
        if open_rooms[fits]:
            number = by_room[fits].pop()
            open_rooms[fits] = bool(by_room[fits])
        else:
            number, fits = len(fill), room
            fill.append(0)
        sequence[item], offset[item] = number, fill[number]
        fill[number] += size
        by_room[fits - size].append(number)
        open_rooms[fits - size] = True
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every token piece of ``docs`` (doc_id, text) in a training sequence.

    Returns the pieces with ``sequence_id`` and the piece's ``offset`` there.
    Other columns are ignored, repeated documents are packed each, and an empty
    table gives an empty result.
    """
    pieces = materialize(token_pieces(docs, tokenizer_file, sequence), "token-pieces")
    groups = pieces.count() // group_pieces + 1

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        number, offset = pack(pdf["length"].to_numpy(), sequence)
        return pdf.assign(sequence_id=(pdf["group"] * 2**32) + number, offset=offset).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    kind = dict(docs.dtypes)["doc_id"]
    return dealt.groupBy("group").applyInPandas(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
