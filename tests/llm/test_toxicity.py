"""The clause grammar and what it learns, on texts made up for the test."""

import random

import pytest

from ledgerflow.llm import toxicity


@pytest.mark.parametrize("symbols, kinds", [("I", ["I"]), ("YI", ["Iy"]), ("IY", ["Iy"]), ("NIYT", ["Iny", "Tny"]), ("YRINI", ["Iry", "Inry"]), ("NRY", [])])
def test_clauses_are_marked_by_what_surrounds_them(symbols, kinds):
    assert toxicity.clause_kinds(symbols) == kinds


def test_every_kind_has_a_weight():
    marked = {kind for text in ("".join(p) for p in toxicity.product("ITYNR", repeat=5)) for kind in toxicity.clause_kinds(text)}
    assert marked == set(toxicity.KINDS)


def scores(spark, texts, model):
    rows = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id long, score string, text string")
    return [row.score for row in toxicity.score_texts(rows, model).orderBy("doc_id").collect()]


def test_without_labels_the_grammar_decides(spark):
    labels = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, toxic int")
    documents = spark.createDataFrame([(1, "you idiot"), (2, None)], "doc_id long, text string")
    model = toxicity.learn_toxicity(documents, labels)
    insult, denied, threat, bare, clean, empty, missing = scores(spark, ["You IDIOT!", "He said you are not an idiot", "I will kill you", "How to kill a process", "A fine day.", "", None], model)
    assert insult > 0.5 > denied > clean and threat > bare and clean == empty == missing < 0.1


def test_learns_inflected_insults_from_labels(spark):
    """Held-out accuracy: the insult is an invented stem with endings that learning never saw."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choice(["ka", "lo", "mi", "ne", "ru", "so"]) for _ in range(pick.randrange(1, 5)))
    text = lambda: " ".join(word() + pick.choice(["", "", ",", "."]) for _ in range(pick.randrange(5, 80)))
    insulting = lambda endings: f"{text()} blörk{pick.choice(endings)} {text()}"
    rows = [(text(), 0) for _ in range(300)] + [(insulting(["a", "elo", "ine", ""]), 1) for _ in range(40)] + [("same " + word(), 1)] * 30
    documents = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)], "doc_id long, toxic long")
    model = toxicity.learn_toxicity(documents, labels)
    found = scores(spark, [insulting(["uru", "sok"]) for _ in range(40)] + [text() for _ in range(100)], model)
    assert min(found[:40]) > 0.5 and sum(score > 0.5 for score in found[40:]) <= 1
    assert "same" not in model.words  # thirty copies of a text count once
    sample = toxicity.learn_toxicity(documents, labels, fit_rows=100)
    assert sample.words and scores(spark, [], sample) == []
