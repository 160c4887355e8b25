"""Packing: an exact round trip to the tokenizer's ids, and full sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from switchyard.llm.packing import encode, pack, pack_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["", None, "a b", "It's  DON'T\t\x1c\x85z　q!!", "ΑΣ ΑΣ. İx", "a ́b é क़x", "<|ENDOFTEXT|> <|endoftext|>x", "word " * 5000, "a b", "1,234.5 %%% café, naïve."]


def _ids(text):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [0]


def test_ids_equal_the_tokenizer():
    assert encode([t or "" for t in TEXTS], TOKENIZER) == [np.array(_ids(t)[:-1], "<u4").tobytes() for t in TEXTS]


def test_every_piece_has_its_place(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece string")
    rows = pack_documents(docs, TOKENIZER).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = _ids(text)
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in pieces] == [
            (k, at, min(2048, len(ids) - at)) for k, at in enumerate(range(0, len(ids), 2048))
        ]
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in pieces]
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("n", [1, 40, 3000])
def test_sequences_are_nearly_full(n):
    rng = np.random.default_rng(n)
    lengths = np.minimum(2048, rng.lognormal(6, 1, n).astype(int) + 1)
    sequence, offset = pack(lengths)
    fill = np.bincount(sequence, lengths)
    assert fill.max() <= 2048 and len(fill) <= lengths.sum() / 2048 * 1.02 + 1
    assert len(set(zip(sequence.tolist(), offset.tolist()))) == n
