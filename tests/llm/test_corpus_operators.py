"""Corpus operators against brute force and round trips, on made-up texts."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pairlens.llm import byte_bpe, chat, decontamination, outliers, partial_matching, repeats, token_files, toxicity
from pairlens.llm.fragments import plain_tokenizer, tokenizer_json
from pairlens.session import scratch_folder

ODD = [None, "", " \n ", "a", "don't  stop<|endoftext|>", "É́ 　x  y", "😀" * 5, "word " * 300]
has_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@has_tokenizers
@pytest.mark.parametrize(("name", "encoder"), [("byte_bpe_50k.json", byte_bpe.ByteEncoder), ("word_bpe_49k.json", token_files.WordEncoder)])
def test_fragments_give_the_ids_of_whole_texts(name, encoder):
    rng = random.Random(3)
    letters = [*"abST 're\n\t .,!12É'ñ 　́😀<>|—", "'s", "<|endoftext|>", "<|EndOfText|>", "<|StartOfText|>", "  "]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000)]
    spec = tokenizer_json(name)
    whole = plain_tokenizer(spec).encode_batch(texts, add_special_tokens=False)
    assert encoder(spec).encode(pa.array(texts)) == [np.array(e.ids, dtype="<u4").tobytes() for e in whole]


@has_tokenizers
def test_encoded_texts_decode_to_themselves(spark):
    spec = tokenizer_json("byte_bpe_50k.json")
    read = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, ODD), spec), spec)
    assert [r.decoded for r in read.orderBy("doc_id").collect()] == [t or "" for t in ODD]


@has_tokenizers
def test_token_files_read_back_in_order(spark):
    folder, spec = scratch_folder(spark, "token-test"), tokenizer_json("word_bpe_49k.json")
    read = token_files.read_token_files(token_files.write_token_files(documents(spark, ODD), folder, spec, 2), folder)
    rows, at = read.orderBy("doc_id").collect(), 0
    for row, text in zip(rows, ODD, strict=True):
        ids = [*plain_tokenizer(spec).encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, dtype="<u4").tolist()) == (at, ids)
        at += len(ids)


def test_any_token_of_a_file_can_be_read_alone():
    ids = np.random.default_rng(1).integers(0, 2**20, 5000).astype("<u4") >> np.arange(5000, dtype="<u4") % 18
    file = token_files.TokenFile(pa.PythonFile(pa.BufferReader(token_files.pack([1], np.array([5000]), ids))))
    assert [int(file.tokens(k, k + 1)[0]) for k in range(0, 5000, 97)] == ids[::97].tolist()
    assert file.tokens(700, 3001).tolist() == ids[700:3001].tolist()


def test_conversations_can_be_read_back(spark):
    # made-up chat turns with control strings inside
    turns = [(1, 0, "user", "a <|end|> <\\|text|> b"), (1, 1, "user", None), (1, 2, "assistant", "<|next|><"), (1, 3, "assistant", "|x"),
             (2, None, None, ""), (2, None, None, "")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = rows.select("conv_id", chat.read_turns(rows.formatted).alias("t"), chat.read_loss_text(rows.formatted, rows.loss_runs).alias("loss"))
    found = {r.conv_id: ([tuple(t) for t in r.t], r.loss) for r in read.collect()}
    assert found[1] == ([(t[2], t[3] or "") for t in turns[:4]], "<|next|><|x")
    assert found[2] == ([("", ""), ("", "")], "")


def test_repeats_are_cut_but_for_their_first_place(spark):
    rng = random.Random(5)
    shared = prose(rng, 60) + " ñandú " + prose(rng, 30)
    texts = [*ODD, shared, prose(rng, 20) + shared[30:400] + prose(rng, 5), shared, "x" * 250, shared[100:230] + shared[90:260]]
    seen, expected = set(), []
    for text in texts:
        raw, gone = (text or "").encode(), set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone |= set(range(k, k + 100))
            seen.add(raw[k : k + 100])
        expected.append(gone)
    rows = repeats.find_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [{i for a, b in repeats.merged(r.repeated_spans) for i in range(a, b)} for r in rows] == expected
    assert repeats.cut_repeats(documents(spark, texts)).where("doc_id = 10").isEmpty()


def test_short_strings_are_found_in_other_surroundings(spark):
    rng = random.Random(7)
    shared = ["".join(rng.choices("abcdefgh", k=24)) for _ in range(12)]
    texts = [*("A" * 12 + s + "B" * 12 for s in shared), *("C" * 12 + s + "D" * 12 for s in shared)]
    rows = repeats.find_repeats(documents(spark, texts), 24).orderBy("doc_id").collect()
    assert [repeats.merged(r.repeated_spans) for r in rows] == [[]] * 12 + [[[12, 36]]] * 12


def test_anchors_are_found_in_little_memory():
    rng = random.Random(6)
    texts = [prose(rng, 300) for _ in range(600)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(600)], "text": texts})
    tracemalloc.start()
    try:
        found = sum(len(b) for b in repeats._find_anchors(100, iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 600 and sum(map(len, texts)) > 800_000
    assert peak < 30_000_000


def test_suffixes_are_sorted():
    rng = random.Random(2)
    texts = [bytes(rng.choices(b"ab", k=60)) for _ in range(40)] + [b"a" * 50 + bytes(rng.choices(b"ab", k=10)) for _ in range(60)]
    groups = [[texts[m] for m in g] for g in repeats.sorted_groups(texts)]
    assert [t for g in groups for t in g] == sorted(texts) and all(len(set(g)) == 1 for g in groups)


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(8)
    items = [prose(rng, 30) for _ in range(5)]
    edited = items[1][:50] + "Z" + items[1][51:90] + items[1][92:]
    texts = [*ODD, prose(rng, 50) + items[0].upper() + prose(rng, 9), prose(rng, 9) + edited, items[2][:60], prose(rng, 200)]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "word")], "item_id long, text string")
    rows = decontamination.find_benchmark_passages(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in rows] == [(7, 9, 0), (8, 0, 0), (9, 1, 3)]
    assert texts[8][rows[1].start : rows[1].stop] == items[0].upper()


def test_chances_of_all_next_symbols_add_up_to_one():
    texts = pa.array(["abracadabra", "abra", "cadabra b"])
    keys, _ = partial_matching.grams(*_bytes(texts))
    keys, counts = partial_matching.summed(keys, np.ones(len(keys)))
    pairs = np.zeros(partial_matching.PAIRS, dtype=np.int64)
    np.add.at(pairs, (keys >> np.uint64(36) << np.uint64(9) | keys & np.uint64(511)).astype(np.int64), counts)
    context = keys[5] >> np.uint64(9) << np.uint64(9)
    every = np.union1d(keys, context | np.arange(257, dtype=np.uint64))
    known = np.zeros(len(every))
    known[np.searchsorted(every, keys)] = counts
    chances = 10 ** partial_matching.code_lengths(every, known, pairs)[every >> np.uint64(9) == context >> np.uint64(9)]
    assert len(chances) == 257 and abs(chances.sum() - 1) < 1e-9


def test_base_scores_follow_from_word_counts(spark):
    texts = [*ODD, "a b A", "b c", "new a"]
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for k, found in enumerate(tokens) if k % 5 for w in found)
    size = counts.total() + len(counts) + 1
    rows = partial_matching.score_texts(documents(spark, texts), F.col("doc_id") % 5 != 0).orderBy("doc_id").collect()
    assert [r.base_score for r in rows] == pytest.approx([sum(math.log10((counts[w] + 1) / size) for w in found) for found in tokens])


def _bytes(texts):
    from pairlens.llm.text import utf8

    return utf8(texts)


def test_text_counts():
    n_words, chars, symbols, lines, repeated, _ = (c.tolist() for c in outliers.text_counts(pa.array(["a b c\na b c\n\n x#", None, "é é é é"])))
    assert (n_words, chars, symbols, lines, repeated) == ([7, 0, 4], [8, 0, 4], [1, 0, 0], [1, 0, 0], [6, 0, 4])


def test_one_extreme_statistic_rejects_a_document(spark):
    rng = random.Random(4)
    clean = [prose(rng, rng.randint(100, 200)) for _ in range(200)]
    # every three neighbouring lines differ, so that lines repeat but no three words do
    lines = "aaabaacabbabcacbaccbbbcbccc"
    odd = [prose(rng, 100) + " #" * 20, "\n".join("fghe" + x for x in lines) + "\n" + prose(rng, 100), prose(rng, 50) + " abcd efgh abch" * 16]
    docs = documents(spark, clean + odd).selectExpr("*", "'en' AS lang", "'web' AS source")
    rows = outliers.judge_documents(docs).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.doc_id for r in rows if not r.kept] == [200, 201, 202]


def test_grammar_tells_aimed_negated_and_reported_insults():
    reader = toxicity.ClauseReader({w: s for s, line in toxicity.WORDS.items() for w in line.split()})
    # made-up sentences
    texts = ["You are an idiot.", "What an idiot!", "He is not an idiot.", "She said idiot.", "I will kill it.", "All is well.", None,
             "I will kill you.", "You, I will kill.", "Idiot, you!", "I will not kill you.", "No idiot, you see."]
    found = [toxicity.FOUND[int(row.argmax())] if row.any() else None for row in reader.counts(pa.array(texts))]
    assert found == ["aimed", "insult", "negated", "reported", "threat", None, None, "menace", "menace", "aimed", "negated", "negated"]
