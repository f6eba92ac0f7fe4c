"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from pairlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, found in near.items():
        best = min(found, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= times * counts[a] else None
    rows = {}
    for a in counts:
        root = a
        while form[root]:
            root = form[root]
        rows[a] = (form[a], root, counts[a], len(near[a]), counts[form[a]] if form[a] else None)
    return rows


def test_variants_equal_a_comparison_of_all_words(spark):
    rng, words = random.Random(4), {}
    for k in range(60):
        base = "".join(rng.choices("aabcdeé÷", k=rng.randint(7, 11)))
        for step in range(25):
            words[base] = rng.choice([2, 3, 25, 40, 300, 5000])
            at = rng.randrange(len(base))
            base = base[:at] + rng.choice(["", "a", "b", "é" + base[at], "c"]) + base[at + rng.randint(0, 1) :]
            if len(base) < 7:
                break
    words["z" * 400], words["z" * 401] = 2, 90
    counts = spark.createDataFrame(list(words.items()), "word string, n long").where("char_length(word) >= 7")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(counts, times=10).collect()}
    want = brute_force({w: n for w, n in words.items() if len(w) >= 7}, 10)
    assert sum(r[0] is not None for r in want.values()) > 50
    assert len({r[1] for r in want.values()}) < len(want)
    assert found == want


def test_words_are_counted_in_whole_texts(spark):
    rng = random.Random(8)
    letters = ["Straßen", "ÉCLAIRS", "éclairs", "Éclairs", "kitchens", "tomatoes", "short", "a×b÷cdefg", " ", " ", "-", "ōkitchens", "1"]
    texts = [None, "", *("".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(200))]
    rows = [*enumerate(texts), (5, texts[9]), (None, texts[9])]
    want = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = crc32(f"{doc}:{run}".encode())
            if mark % 31 == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            want[run] += 1
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    found = {r.word: r.n for r in spelling.count_words(docs, damage_every=31).collect()}
    assert found == {w: n for w, n in want.items() if len(w) >= 7}


def test_no_words_give_no_groups(spark):
    empty = spelling.count_words(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string"))
    assert spelling.group_variants(empty).count() == 0
