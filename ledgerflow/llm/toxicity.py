"""Toxicity of texts by a weighted grammar of clauses instead of single words.

A text's words become insults, threats, targets, negations and words of reported speech;
all others are skipped. Finite-state transducers, composed into one, mark each insult and
threat of a clause by what surrounds it, so that "you idiot", "you are no idiot" and "they
called me an idiot" count differently. How much each kind of clause counts, and further
insults with their inflections, are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus_table, saved, text_slices

INSULT, THREAT, TARGET, NEGATION, REPORT, END = "ITYNR."

#: Words of the grammar in English, German, French and Spanish, with which learning starts.
WORDS = {
    INSULT: "idiot moron stupid dumb fool loser scum trash pathetic disgusting worthless clown imbecile jerk dumm dummkopf versager abschaum "
    "widerlich wertlos imbécile crétin débile minable ordure idiota estúpido imbécil basura asqueroso inútil",
    THREAT: "kill hurt beat destroy strangle stab töten umbringen schlagen verprügeln vernichten tuer frapper égorger matar golpear destruir",
    TARGET: "you your yours yourself he she they them du dich dir dein ihr euch sie tu toi te vous ton votre tú ti usted ustedes vosotros",
    NEGATION: "not no never neither nobody nicht kein keine niemals nie pas jamais aucun nunca jamás ningún tampoco",
    REPORT: "said says called calls wrote writes quoted claimed sagte sagt nannte schrieb behauptete dit disait appelé écrit dijo dice llamó escribió",
}

MARKS = {TARGET: "y", NEGATION: "n", REPORT: "r"}

#: Kinds of marked words: an insult or threat with any of the marks.
KINDS = [body + "".join(marks) for body in INSULT + THREAT for marks in product(*(("", mark) for mark in "nry"))]

STEMS = range(4, 7)  # lengths of word beginnings that are learned like words
STRONGEST = 6.0  # no word counts more, in natural log odds
_TOKEN = re.compile(r"[^\W\d_]+|[.,;:!?\n]")


class Model(NamedTuple):
    """Weights of insults and threats (a stem ends in *) and, by kind of clause, how they add up."""

    words: dict[str, tuple[str, float]]
    bias: float
    kinds: dict[str, float]


def _marker(trigger: str, mark: str) -> Callable[[bool, str], tuple[bool, str]]:
    """A transducer that marks every insult and threat after ``trigger``."""

    def step(seen: bool, symbol: str) -> tuple[bool, str]:
        if symbol == trigger:
            return True, symbol
        return seen, symbol + mark if seen and symbol[0] in INSULT + THREAT else symbol

    return step


def _composed(*parts: Callable) -> Callable[[tuple, str], tuple[tuple, str]]:
    """One transducer that feeds each part's output to the next; its arcs are kept once found."""

    @cache
    def step(states: tuple, symbol: str) -> tuple[tuple, str]:
        after = []
        for part, state in zip(parts, states):
            state, symbol = part(state, symbol)
            after.append(state)
        return tuple(after), symbol

    return step


_FORWARD = _composed(_marker(NEGATION, "n"), _marker(REPORT, "r"), _marker(TARGET, "y"))
_BACKWARD = _composed(_marker(TARGET, "y"))


def clause_kinds(symbols: str) -> list[str]:
    """The kind of every insult and threat of a clause: a target counts on either side of it."""
    states, forward = (False, False, False), []
    for symbol in symbols:
        states, marked = _FORWARD(states, symbol)
        forward.append(marked)
    states, kinds = (False,), []
    for symbol in reversed(forward):
        states, marked = _BACKWARD(states, symbol)
        if marked[0] in INSULT + THREAT:
            kinds.append(marked.replace("yy", "y"))
    return kinds[::-1]


class Grammar(dict):
    """The symbol and weight of each word, or None; words are looked up once while they are kept."""

    def __init__(self, words: dict[str, tuple[str, float]]):
        super().__init__()
        self.words = {word: (kind, 1.0) for kind, listed in WORDS.items() for word in listed.split() if kind in MARKS} | words

    def __missing__(self, token: str) -> tuple[str, float] | None:
        if len(self) > 1_000_000:
            self.clear()
        if len(token) == 1 and not token.isalpha():
            found = (END, 0.0)
        else:
            entries = (self.words.get(entry) for entry in (token, *(token[:n] + "*" for n in STEMS)))
            found = max((entry for entry in entries if entry), key=lambda entry: entry[1], default=None)
        self[token] = found
        return found

    def features(self, text: str) -> list[float]:
        """Per kind of clause, the log of one plus the weights of its words."""
        sums = dict.fromkeys(KINDS, 0.0)
        symbols, weights = "", []
        for symbol, weight in [*filter(None, map(self.__getitem__, _TOKEN.findall(text.lower()))), (END, 0.0)]:
            if symbol != END:
                symbols += symbol
                if symbol in INSULT + THREAT:
                    weights.append(weight)
            elif symbols:
                if weights:
                    for kind, counted in zip(clause_kinds(symbols), weights):
                        sums[kind] += counted
                symbols, weights = "", []
        return np.log1p(list(sums.values())).tolist()


def _text_features(words: dict[str, tuple[str, float]], weights: tuple[float, ...] | None = None):
    """Per text its number and features, or with weights its score."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(words)
        for batch in text_slices(batches, "text"):
            found = np.array([grammar.features(text or "") for text in batch.column("text").to_pylist()])
            if weights is None:
                values = pa.array(found.tolist(), pa.list_(pa.float64()))
            else:
                values = pa.array(1 / (1 + np.exp(-(weights[0] + found @ np.array(weights[1:])))))
            yield pa.record_batch([*batch.columns[:-1], values], names=[*batch.schema.names[:-1], "value"])

    return read


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different words and stems with the words around their first place."""
    for batch in text_slices(batches, "text"):
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            words = [word for word in _TOKEN.findall((text or "").lower()) if word[0].isalpha()]
            first: dict[str, str] = {}
            for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                if word not in first:
                    around = f"{before} {after}"
                    for entry in (word, *(word[:n] + "*" for n in STEMS if n < len(word))):
                        first.setdefault(entry, around)
            yield pa.record_batch([pa.array(list(first), pa.string()), pa.array(list(first.values()), pa.string()), pa.array([toxic] * len(first), pa.int32())], names=["entry", "around", "toxic"])


def learn_words(labelled: DataFrame) -> dict[str, tuple[str, float]]:
    """Weights of the grammar's insults and threats, and of others that only toxic texts use.

    An entry counts once per text and once per surroundings, so copies of a text count once.
    It is new if so many toxic texts would hold it by chance for less than one entry of all.
    """
    counts = labelled.select("toxic", "text").mapInArrow(_entries, "entry string, around string, toxic int").distinct()
    counts = saved(counts.groupBy("entry").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).where("t + c > 1"), "toxic-words")
    n, toxic, clean = counts.agg(F.count("*"), F.sum("t"), F.sum("c")).first()
    listed = {word: kind for kind in (INSULT, THREAT) for word in WORDS[kind].split()}
    if not toxic or not clean:
        return {word: (kind, 3.0) for word, kind in listed.items()}
    rate = toxic / (toxic + clean)
    t, c = F.col("t"), F.col("c")
    chance = t * F.log(F.greatest(t, F.lit(1)) / ((t + c) * rate)) + c * F.log(F.greatest(c, F.lit(1)) / ((t + c) * (1 - rate)))
    new = (t > (t + c) * rate) & (chance > float(np.log(n)))
    odds = np.log(rate / (1 - rate))
    found = {word: (kind, 2.0, 0.1) for word, kind in listed.items()}
    rows = {row.entry: row for row in counts.where(new | F.col("entry").isin(list(listed))).collect()}
    words = {}
    for word in {**found, **rows}:
        kind, more, less = found.get(word, (INSULT, rate, 1 - rate))
        seen_toxic, seen_clean = (rows[word].t, rows[word].c) if word in rows else (0, 0)
        words[word] = (kind, float(np.clip(np.log((seen_toxic + more) / (seen_clean + less)) - odds, 0, STRONGEST)))
    return words


def _expected(kind: str) -> float:
    """What a kind of clause counts before any label is seen."""
    base = 2.5 if kind[0] == INSULT else 0.5
    return base + ("y" in kind) * (0.5 if kind[0] == INSULT else 1.5) - ("n" in kind) * 1.0 - ("r" in kind) * 0.7


def fit_kinds(features: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Bias and weight per kind: logistic regression drawn towards what is expected."""
    expected = np.array([-3.0, *map(_expected, KINDS)])
    x = np.column_stack([np.ones(len(toxic)), features.reshape(len(toxic), len(KINDS))])
    weights = expected.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - (weights - expected)
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1]), slope)
        weights += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-6:
            break
    return weights


def learn_toxicity(documents: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> Model:
    """Learn from the ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) calls 0 or 1.

    Learns from about ``fit_rows`` labels at most; beyond that number, from an even sample.
    Labels that are null or anything else are left out. Without labels the grammar's own
    words and expected weights hold.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = fit_rows / max(1, labels.count())
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The sample's size is bounded, so the texts stay where they are.
    labelled = saved(documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("toxic", "text"), "labelled-texts")
    words = learn_words(labelled)
    rows = labelled.mapInArrow(_text_features(words), "toxic int, value array<double>").collect()
    weights = fit_kinds(np.array([row.value for row in rows]), np.array([row.toxic for row in rows], float))
    return Model(words, float(weights[0]), dict(zip(KINDS, weights[1:].tolist())))


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text scores like an empty one."""
    weights = (model.bias, *(model.kinds[kind] for kind in KINDS))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_text_features(model.words, weights), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, value double").withColumnRenamed("value", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; a fifth of the labelled ones is held out from learning."""
    documents = read_corpus_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_corpus_table(spark, root, "labels").where(~held_out)
    scored = score_texts(documents, learn_toxicity(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
