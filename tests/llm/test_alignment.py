"""Tokens of two tokenizers aligned, against sets of their ends."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pairlens.llm import alignment
from pairlens.llm.fragments import plain_tokenizer, tokenizer_json

has_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_overlaps_are_those_of_all_pairs(work):
    rng = np.random.default_rng(work)
    for _ in range(60):
        size = int(rng.integers(1, 60))
        a, b = (np.unique(np.append(rng.integers(1, size + 1, rng.integers(0, size + 1)), size)) for _ in range(2))
        begin_a, begin_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        want = [(i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b)) if max(begin_a[i], begin_b[j]) < min(a[i], b[j])]
        assert [*zip(*(x.tolist() for x in alignment.overlaps(a, b, work)), strict=True)] == want


def brute_force(texts):
    from sentencepiece import SentencePieceProcessor

    first = plain_tokenizer(tokenizer_json("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=alignment.piece_model())
    encoder = alignment.Aligner(tokenizer_json("byte_bpe_50k.json"), alignment.piece_model())
    rows = []
    for text in texts:
        whole = f" {text}".encode() if text else b""
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelt = [[t.tokens[i] for i in ids] for t, ids in ((encoder.a, a), (encoder.b, b))]
        if any(b"".join(s) != whole for s in spelt):
            a, b, spelt = [], [], [[], []]
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelt]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        rows.append((len(a), len(b), len(groups), ";".join(groups), links))
    return rows


@has_tokenizers
def test_groups_and_counts_equal_brute_force(spark):
    rng = random.Random(5)
    # special strings, byte pieces, wide spaces and the sign that stands for a space in pieces
    letters = [*"abST 're\n\t .,!12É'ñ 　́😀<>|—日本\x00", "'s", "<|endoftext|>", "<s>", "</s>", "<0x41>", "  ", "   ", "the", "ing", " th", "über"]
    texts = [None, "", "a", " ", "a▁b", *("".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(1500)), "a the " * 5000]
    want = brute_force(texts)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, links long").repartition(3)
    aligned = alignment.align_tokens(docs, tokenizer_json("byte_bpe_50k.json"), alignment.piece_model()).persist()
    pairs = Counter(link for row in want for link in row[4])
    most = Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    counts = alignment.pair_counts(aligned)
    # one block, and several
    for block in (alignment.BLOCK, len(pairs) // 3):
        rows = alignment.add_pair_counts(aligned, counts, block).orderBy("doc_id").collect()
        for row, (n_a, n_b, n_groups, groups, links) in zip(rows, want, strict=True):
            assert (row.n_a, row.n_b, row.n_groups, row.groups) == (n_a, n_b, n_groups, groups)
            assert row.count_sum == sum(pairs[x] for x in links)
            assert row.n_best == sum(pairs[x] == most[x[1]] for x in links)
    aligned.unpersist()


@has_tokenizers
def test_no_tokens_at_all(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    for some in (docs, docs.limit(0)):
        aligned = alignment.align_tokens(some, tokenizer_json("byte_bpe_50k.json"), alignment.piece_model())
        rows = alignment.add_pair_counts(aligned, alignment.pair_counts(aligned)).collect()
        assert [(r.n_a, r.groups, r.n_best, r.count_sum) for r in rows] == [(0, "", 0, 0)] * some.count()


@has_tokenizers
def test_workers_keep_no_fragments_after_a_task(spark):
    spec, model = tokenizer_json("byte_bpe_50k.json"), alignment.piece_model()

    def remembered(batches):
        for _ in batches:
            pass
        if alignment._aligner.cache_info().currsize:
            encoders = alignment._aligner(spec, model)
            yield pa.RecordBatch.from_arrays([pa.array([len(encoders.a.seen) + len(encoders.b.seen)])], names=["n"])

    docs = spark.createDataFrame([(k, f"some words and number {k}") for k in range(40)], "doc_id long, text string").repartition(4)
    assert alignment.align_tokens(docs, spec, model).where("n_a > 0").count() == 40
    found = [r.n for r in spark.range(0, 8, 1, 4).mapInArrow(remembered, "n long").collect()]
    assert found and not any(found)
