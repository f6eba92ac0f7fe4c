"""Spelling variants: words one edit away from a much more frequent word.

One inserted, deleted or replaced letter changes the multiset of a word's letters in at
most two places. The multiset is a binary vector with one dimension for every first,
second, third ... occurrence of a letter. Its dimensions are dealt into four parts. Two
vectors that differ in two dimensions agree on at least two of the parts, and two that differ in one
dimension agree on the first two parts or on the last two. A word is entered under every
such choice of parts, and words that meet under one are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.text import mix
from pairlens.session import Materializer

#: Parts that the dimensions of a vector are dealt into.
PARTS = 4
#: A task passes its counts on when it holds so many words.
HELD_WORDS = 500_000

#: Letters in about the order of their frequency; neighbours in it go to different parts.
FREQUENT_FIRST = "etaoinshrdlcumwfgypbvkjxqz"

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def damaged(doc_id: int, run: str, every: int) -> str:
    """``run`` as it is, or without one letter if ``every`` divides its checksum within the document."""
    mark = crc32(f"{doc_id}:{run}".encode())
    at = mark % len(run)
    return run if mark % every else run[:at] + run[at + 1 :]


def count_words(docs: DataFrame, shortest: int = 7, damage_every: int | None = None) -> DataFrame:
    """Rows (word, n): runs of Latin letters in all texts, A-Z in lower case, of at least ``shortest`` letters.

    With ``damage_every``, about one in so many words of a document loses a letter first, by a rule that depends on
    the document and the word alone: a corpus with known misspellings, to measure what is found. Null texts have
    no words; a row without a doc_id counts as document ``None``.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = Counter(runs.findall((text or "").encode().translate(_LOWER).decode()))
                if damage_every is None:
                    held.update(found)
                else:
                    for run, n in found.items():
                        held[damaged(doc, run, damage_every)] += n
                if len(held) > HELD_WORDS:
                    yield _counts(held)
                    held.clear()
        yield _counts(held)

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.where(F.char_length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))


def _counts(held: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])


def letter_parts(letters: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each word's letter multiset in each of the PARTS parts; ``row`` tells whose letter is whose."""
    order = np.lexsort((letters, row))
    letters, row = letters[order], row[order]
    new = np.flatnonzero(np.concatenate([[True], (letters[1:] != letters[:-1]) | (row[1:] != row[:-1])])) if len(row) else row
    nth = np.arange(len(row)) - np.repeat(new, np.diff(new, append=len(row)))
    dimension = mix((letters << 32 | nth).view(np.uint64))
    hashes = np.zeros((rows, PARTS), dtype=np.uint64)
    rank = np.arange(256)
    rank[[ord(c) for c in FREQUENT_FIRST]] = range(len(FREQUENT_FIRST))
    np.add.at(hashes, (row, (rank[letters % 256] + nth) % PARTS), dimension)
    return hashes


def signatures(words: list[str]) -> np.ndarray:
    """The keys under which each word is entered, one row a word.

    Words of equal length meet under even keys, a word and one with a letter more under odd keys, for which
    every word is entered as the shorter and as the longer of the two. An edit also leaves one half of a word as
    it is, so every choice of parts is entered with either half, which keeps words of the same letters in other orders apart.
    """
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    row, stops = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
    starts, at = stops - sizes, np.arange(len(letters))
    parts = letter_parts(letters, row, len(words))
    # sums of hashed letters and places, from which the hash of any first or last letters follows
    ahead, behind = (np.cumsum(np.append(np.uint64(0), mix((letters << 32 | place).view(np.uint64))))
                     for place in (at - starts[row], stops[row] - 1 - at))
    choices, keys = [*combinations(range(PARTS), 2)], []
    for odd, longer, kept in ((0, 0, choices), (1, 0, (choices[0], choices[-1])), (1, 1, (choices[0], choices[-1]))):
        length = sizes - longer
        halves = (mix(ahead[starts + length // 2] - ahead[starts]), ~mix(behind[stops] - behind[stops - length // 2]))
        for label, (p, q) in enumerate(kept):
            chosen = mix(parts[:, p] + parts[:, q] + (length * PARTS**2 + label).astype(np.uint64))
            keys += [mix(chosen + half) << np.uint64(1) | np.uint64(odd) for half in halves]
    return np.column_stack(keys).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, near) for all distinct words that differ by one inserted, deleted or replaced letter, both ways.

    ``words`` has a column ``word`` of distinct words with at least two letters.
    """
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = signatures(batch.column(0).to_pylist())
            offsets = pa.array(np.arange(0, keys.size + 1, keys.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                                             names=["word", "keys"])

    # the planner takes the entries for as small as the words and would broadcast them
    entered = words.select("word").mapInArrow(enter, "word string, keys array<long>").select("word", F.explode("keys").alias("key")).hint("merge")
    met = entered.alias("a").join(entered.alias("b"), F.expr("""
        a.key = b.key AND char_length(b.word) - char_length(a.word) = (a.key & 1) AND ((a.key & 1) = 1 OR a.word < b.word)
        AND levenshtein(a.word, b.word, 1) = 1"""))
    links = met.select(F.col("a.word").alias("word"), F.col("b.word").alias("near")).distinct()
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return links.select(F.explode(both).alias("l")).select("l.word", "l.near")


def group_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """Per word: the form it is probably a misspelling of, and the form at the end of the chain.

    ``counts`` has distinct words and their counts ``n``. A word's ``form`` is its nearest neighbour of largest n (of
    equals, the first in code-point order) if that has at least ``times`` the word's own n, else null. ``root`` follows
    forms to the last one. Also returns ``n``, ``n_near`` (neighbours) and ``form_n``.
    """
    keep = Materializer(counts.sparkSession, "spelling-variants")
    counts = keep(counts.select("word", "n"))
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # the least of (-n, word) is the most frequent neighbour and, of equals, the first
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = counts.join(best, "word", "left")
    enough = -F.col("best.less") >= F.lit(times) * F.col("n")
    forms = keep(found.select("word", F.when(enough, F.col("best.near")).alias("form"), "n",
                              F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, -F.col("best.less")).alias("form_n")))
    # n grows by the factor at every step, so a chain is no longer than the logarithm of the largest n
    steps = keep(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = keep(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")))
        steps = moved.select("word", "root")
        if moved.where("on").isEmpty():
            break
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups the spelling variants among words that occur twice in a corpus where every 31st word lost a letter."""
    counts = count_words(spark.read.parquet(f"{base}/documents.parquet"), shortest=7, damage_every=31)
    return group_variants(counts.where("n >= 2"), times=10)
