"""Toxicity by a grammar of weighted finite-state transducers over clauses.

Words become symbols: insult, threat, target, negation, speech. Small transducers each
rewrite the symbols of a clause from left to right: one marks what a negation within three
words covers, one marks what follows a word of speech, one turns a threat near a target into
a menace, and one turns an insult before or after a target into an aimed insult. They are composed into one machine, which reads every
clause that holds an insult or a threat. A document's score comes from its number of
clauses by the weightiest symbol the machine gives them.

Insults are learned from labelled documents; which words aim, negate or report is listed
for English, German, French and Spanish.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlens.llm.labels import fit_logistic, labelled_sample, probability, remainder
from pairlens.llm.text import add_text_columns, utf8, words

#: Labelled documents per class that words and weights are learned from.
SAMPLE = 15_000
#: A word is an insult if so many toxic documents hold it, at e**3 times the rate of clean ones,
#: after this many different words for each of those documents. Words that stand out only
#: because copies of one toxic text share them always follow the same word.
LEAST_DOCUMENTS, LEAST_LOG_ODDS, LEAST_VARIETY = 3, 3.0, 0.3

WORDS = {
    "insult": "idiot moron stupid pathetic worthless scum loser trash disgusting clown dumb "
              "trottel dummkopf abschaum connard imbécile ordure imbécil estúpido basura",
    "threat": "kill hurt destroy strangle töten umbringen vernichten tuer frapper détruire matar golpear destruir",
    "target": "you your yours he she they them him du dich dein ihr euch tu toi ton vous eux tú ti vosotros ustedes ellos",
    "negation": "not never no isn't aren't nicht nie kein keine ne pas jamais nunca jamás",
    "speech": "said says wrote called claims reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
OTHER = "other"
#: What the machine can make of an insult or threat, weightiest first.
FOUND = ("aimed", "menace", "insult", "threat", "negated", "reported")

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".!?;:\n")] = True
_PARTED = np.array([c < 128 and not chr(c).isalnum() and c != ord("'") for c in range(256)])


class Transducer(NamedTuple):
    """States and, for (state, symbol), the next state and the symbol put out; other symbols pass in place."""

    start: object
    arcs: dict[tuple[object, str], tuple[object, str]]

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        return self.arcs.get((state, symbol), (state, symbol))


def aiming() -> Transducer:
    """An insult is aimed at a target before or after it in the same clause; one after it shows at the target."""
    arcs = {(0, "insult"): (2, "insult"), (1, "insult"): (1, "aimed")}
    for s in ("target", "menace"):
        arcs |= {(0, s): (1, s), (2, s): (1, "aimed")}
    return Transducer(0, arcs)


def threatening(reach: int = 3) -> Transducer:
    """A threat at most ``reach`` words before or after a target is a menace, which shows at the later of the two."""
    arcs = {(0, "target"): (("target", reach), "target"), (0, "threat"): (("threat", reach), "threat")}
    for k in range(1, reach + 1):
        for seen in ("target", "threat"):
            later = (seen, k - 1) if k > 1 else 0
            arcs |= {((seen, k), s): (later, s) for s in (OTHER, "insult", "negation", "speech", "negated", "reported")}
        arcs |= {
            (("target", k), "target"): (("target", reach), "target"),
            (("target", k), "threat"): (("target", k - 1) if k > 1 else 0, "menace"),
            (("threat", k), "target"): (("target", reach), "menace"),
            (("threat", k), "threat"): (("threat", reach), "threat"),
        }
    return Transducer(0, arcs)


def negating(reach: int = 3) -> Transducer:
    """Insults and threats at most ``reach`` words after a negation are negated."""
    arcs = {(k, "negation"): (reach, "negation") for k in range(reach + 1)}
    for k in range(1, reach + 1):
        arcs |= {(k, s): (k - 1, s) for s in (OTHER, "target", "speech")}
        arcs |= {(k, s): (k - 1, "negated") for s in ("insult", "threat")}
    return Transducer(0, arcs)


def reporting() -> Transducer:
    """What follows a word of speech is reported, not said."""
    return Transducer(0, {(0, "speech"): (1, "speech")} | {(1, s): (1, "reported") for s in ("insult", "threat")})


def compose(first: Transducer, second: Transducer, symbols: list[str]) -> Transducer:
    """The machine that feeds what ``first`` puts out to ``second``."""
    start = (first.start, second.start)
    arcs, open_states, done = {}, [start], {start}
    while open_states:
        a, b = state = open_states.pop()
        for symbol in symbols:
            next_a, middle = first.step(a, symbol)
            next_b, out = second.step(b, middle)
            arcs[state, symbol] = ((next_a, next_b), out)
            if (next_a, next_b) not in done:
                done.add((next_a, next_b))
                open_states.append((next_a, next_b))
    return Transducer(start, arcs)


class ToxicityModel(NamedTuple):
    """Words by symbol, and the weight of each kind in FOUND, then the intercept."""

    lexicon: dict[str, str]
    weights: list[float]


class ClauseReader:
    """Finds the clauses of texts that hold an insult or a threat, and runs the grammar on them."""

    def __init__(self, lexicon: dict[str, str]):
        symbols = [*WORDS, OTHER]
        # what is negated or reported is no longer aimed at anyone
        self.machine = negating()
        for following in (reporting(), threatening(), aiming()):
            self.machine = compose(self.machine, following, symbols)
        entries = sorted(lexicon)
        keys = words(*utf8(pa.array(entries)), fold=True, between=_PARTED)
        order = np.argsort(keys.key)
        self.keys, self.symbols = keys.key[order], [lexicon[entries[i]] for i in keys.row[order]]
        self.heavy = np.array([s in ("insult", "threat") for s in self.symbols])

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Per text the number of clauses by the weightiest kind in each."""
        data, begins = utf8(texts)
        out = np.zeros((len(texts), len(FOUND)))
        found = words(data, begins, fold=True, between=_PARTED)
        if not len(found.key) or not len(self.keys):
            return out
        entry = np.minimum(np.searchsorted(self.keys, found.key), len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[entry] == found.key)
        entry = entry[hits]
        clause = np.cumsum(_BREAK[data])[found.start[hits]] + found.row[hits]
        wanted = np.isin(clause, clause[self.heavy[entry]])
        runs: dict[tuple[int, int], list[tuple[int, str]]] = {}
        for row, c, at, e in zip(*(x[wanted].tolist() for x in (found.row[hits], clause, hits, entry)), strict=True):
            runs.setdefault((row, c), []).append((at, self.symbols[e]))
        for (row, _), symbols in runs.items():
            out[row, self.judge(symbols)] += 1
        return out

    def judge(self, symbols: list[tuple[int, str]]) -> int:
        """The weightiest kind in one clause, given its listed words with their places."""
        state, last, best = self.machine.start, None, len(FOUND) - 1
        for at, symbol in symbols:
            for _ in range(min(at - last - 1, 4) if last is not None else 0):
                state, _ = self.machine.step(state, OTHER)
            state, out = self.machine.step(state, symbol)
            last = at
            if out in FOUND:
                best = min(best, FOUND.index(out))
        return best


_LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")


def _seen_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            for word in set(_LETTERS.findall((text or "").lower())):
                counts.setdefault(word, [0, 0])[label] += 1
    columns = [pa.array(counts, pa.string()), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1))]
    yield pa.RecordBatch.from_arrays(columns, names=["word", "clean", "toxic"])


def learn_insults(sample: DataFrame) -> list[str]:
    """Words far more frequent in toxic than in clean documents of a sample (text, label)."""
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    seen = sample.select("text", "label").mapInArrow(_seen_words, "word string, clean long, toxic long")
    seen = seen.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = (F.log((F.col("toxic") + 0.5) / (totals.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (totals.get(0, 0) + 1)))
    chosen = seen.where((F.col("toxic") >= LEAST_DOCUMENTS) & (odds >= LEAST_LOG_ODDS)).select("word", "toxic").collect()
    documents = {r.word: r.toxic for r in chosen}

    def before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = set()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = _LETTERS.findall((text or "").lower())
                pairs.update(p for p in zip(found, ["", *found]) if p[0] in documents)
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], names=["word", "previous"])

    varied = sample.where("label = 1").select("text").mapInArrow(before, "word string, previous string")
    varied = varied.groupBy("word").agg(F.countDistinct("previous").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
    return [r.word for r in varied.collect() if r.n >= LEAST_VARIETY * documents[r.word]]


@lru_cache(maxsize=2)
def _reader(entries: tuple[tuple[str, str], ...]) -> ClauseReader:
    return ClauseReader(dict(entries))


def _count(entries, texts: pa.Array):
    return list(_reader(entries).counts(texts).T)


def _score(model: ToxicityModel, texts: pa.Array):
    counts = np.log1p(_reader(tuple(sorted(model.lexicon.items()))).counts(texts))
    return [probability(counts @ np.array(model.weights[:-1]) + model.weights[-1])]


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learns insults and weights from at most SAMPLE documents per class, whole texts each.

    Without labelled documents the listed words count, each kind with weight 4.
    """
    sample = labelled_sample(docs, labels, label, SAMPLE)
    listed = {w: symbol for symbol, line in WORDS.items() for w in line.split()}
    lexicon = dict.fromkeys(learn_insults(sample), "insult") | listed
    fields = [T.StructField(f, T.DoubleType()) for f in FOUND]
    counted = add_text_columns(sample, "text", partial(_count, tuple(sorted(lexicon.items()))), fields)
    rows = np.array(counted.select("label", *FOUND).collect(), dtype=float).reshape(-1, len(FOUND) + 1)
    if len(np.unique(rows[:, 0])) < 2:
        return ToxicityModel(lexicon, [4.0] * len(FOUND) + [-2.0])
    weights = fit_logistic(np.log1p(rows[:, 1:]), rows[:, 0])
    # a kind that the sample never shows keeps the weight of a plain insult, or half of it
    plain = weights[FOUND.index("insult")]
    unseen = ~rows[:, 1:].any(axis=0)
    weights[:-1][unseen] = np.where(np.isin(FOUND, ["negated", "reported"]), plain / 2, plain)[unseen]
    return ToxicityModel(lexicon, weights.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds the chance, 0 to 1, that a text is toxic; null counts as an empty text."""
    return add_text_columns(docs, text, partial(_score, model), [T.StructField(score, T.DoubleType())])


def toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Scores every document; a fifth of them, set aside by number, never takes part in learning."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = fit_toxicity_model(docs, spark.read.parquet(f"{base}/labels.parquet").where(remainder(5) != 0))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
