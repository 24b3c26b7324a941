"""Collocations against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import phrases


def plain_collocations(rows, longest, least, top):
    total, counts = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + m]) for i in range(len(words)) for m in range(1, longest + 1) if i + m <= len(words))
    result = []
    for lang in total:
        found = {key[1:]: n for key, n in counts.items() if key[0] == lang and n >= least}
        inside = Counter()
        for words, n in found.items():
            for m in range(2, len(words)):
                for i in range(len(words) - m + 1):
                    inside[words[i : i + m]] = max(inside[words[i : i + m]], n)
        scored = []
        for words, a in found.items():
            if len(words) > 1 and 100 * inside[words] < 50 * a:
                score, _, l, r = min((10**6 * a * a // (found[words[:k]] * found[words[k:]]), k, found[words[:k]], found[words[k:]]) for k in range(1, len(words)))
                scored.append((-score, -a, " ".join(words).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def texts(seed):
    """Made-up texts of few words, with odd signs, so that many phrases repeat."""
    pick = random.Random(seed)
    vocabulary = ["New", "york", "city", "of", "the", "É", "ß\x00", "a\x1fb", "日本", "x y", "<|endoftext|>"]
    text = lambda: "".join(pick.choice(vocabulary[: pick.choice([3, 11])]) + pick.choice([" ", " ", " ", "\t ", ". ", "\x0b", "\r\n", ",", " ", " "]) for _ in range(pick.randrange(60)))
    rows = [(text(), pick.choice(["en", "en", "de", None, "und"])) for _ in range(150)]
    return rows + [(None, "en"), ("", None), (" . ", "fr"), *[rows[0]] * 20, ("the york " * 5000, "en")]


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 3, 7), (2, 40, 50)])
def test_collocations_equal_plain_counting(spark, monkeypatch, longest, least, top):
    monkeypatch.setattr(phrases, "BUCKET_ROWS", 500)
    rows = texts(top)
    documents = spark.createDataFrame([(t, l, "x") for t, l in rows], "text string, lang string, word string").repartition(6)
    found = phrases.collocations(documents, longest, least, top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest, least, top)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()


def test_sort_counts_prefixes():
    rows = np.random.default_rng(1).integers(0, 4, (3000, 3))
    rows[rows[:, 0] == 0, 1] = 0
    rows[rows[:, 1] == 0, 2] = 0
    numbers = np.arange(3000) % 5 + 1
    want = Counter()
    for row, n in zip(rows.tolist(), numbers.tolist()):
        for depth in (2, 3):
            if 0 not in row[:depth]:
                want[tuple(row[:depth])] += n
    got = {tuple(ids.tolist()): n for ids, n in phrases.frequent_prefixes(np.column_stack([rows, numbers]), 300)}
    assert got == {key: n for key, n in want.items() if n >= 300} and got
