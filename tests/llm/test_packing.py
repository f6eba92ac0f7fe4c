"""Documents cut into sequences whose lengths are powers of two."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pairlens.llm import packing
from pairlens.llm.fragments import plain_tokenizer, tokenizer_json
from pairlens.session import scratch_folder

ODD = [None, "", " \n ", "a", "don't  stop<|endoftext|>", "É́ 　x  y", "😀" * 5, "word " * 300, "word " * 300]


def test_binary_pieces_add_up():
    assert packing.binary_pieces(1, 8) == [1]
    assert packing.binary_pieces(8, 8) == [8]
    assert packing.binary_pieces(29, 8) == [8, 8, 8, 4, 1]
    for tokens in range(1, 300):
        pieces = packing.binary_pieces(tokens, 32)
        assert sum(pieces) == tokens and all(p & (p - 1) == 0 and p <= 32 for p in pieces)
        assert len(pieces) == tokens // 32 + (tokens % 32).bit_count()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_sequences_hold_every_token_once(spark):
    spec = tokenizer_json("byte_bpe_50k.json")
    rows = [(i if i != 3 else None, t, "other") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    folder = scratch_folder(spark, "packing-test") + "/out"
    packing.write_sequences(docs, folder, spec, end_id=1, longest=64)
    found = packing.read_sequences(spark, folder).orderBy("sequence_id").collect()
    assert len({r.sequence_id for r in found}) == len(found)
    assert [r.length for r in found] == sorted(r.length for r in found)
    for doc, text, _ in rows:
        want = [*plain_tokenizer(spec).encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in found if r.doc_id == doc), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist() == want
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(len(r.ids) == 4 * r.length and r.doc_tokens == len(want) for r in pieces)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_no_documents_give_no_sequences(spark):
    folder = scratch_folder(spark, "packing-test") + "/out"
    packing.write_sequences(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_json("byte_bpe_50k.json"), 1)
    assert packing.read_sequences(spark, folder).count() == 0
