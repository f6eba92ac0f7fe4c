"""Stages of the corpus pipeline on repeated rows, odd columns and short benchmark items."""

from __future__ import annotations

import os
import random

import pytest
from pairlens.llm import decontamination


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Who is Ada?"), (2, "The capital of Peru is Lima"), (3, "xy"), (4, " \n"), (5, None)]
    texts = ["so  who IS\tada? asked", "Who is Ada?", "who is Adam?", "a who is ada? b who is ada?", "x, the capital of Peru is Lima.",
             "the capital of Peru is Limassol", "the capital of peru\nis lima", "who is", "", None, "xyz xy", "xy", "the xapital of Peru is Lima"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    # two spaces part words like one, but longer items must match byte by byte
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (3, 1), (4, 2), (6, 2), (10, 3), (11, 3)}
    passages = {(r.doc_id, r.item_id): (texts[r.doc_id].encode()[r.start : r.stop].decode(), r.edits) for r in found}
    assert passages[0, 1] == ("who IS\tada?", 0) and passages[4, 2] == ("the capital of Peru is Lima", 0) and passages[10, 3] == ("xy", 0)
