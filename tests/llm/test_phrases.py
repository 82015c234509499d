"""Collocations against a plain count of all phrases; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from nowcast.llm import phrases

draw = random.Random(4)
WORDS = "red Blue green of the a über x-ray 日本".split()
LEAST = 6


def text(words):
    return "".join(word + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for word in draw.choices(WORDS, k=words))


ROWS = [(None, "en"), ("", "en"), (" ,.\n", "fr"), ("of the the the the the the the", "en"), ("red " * 5000, None)]
ROWS += [(text(draw.randint(1, 60)), draw.choice(["en", "en", "fr", None])) for _ in range(80)]
ROWS += [("New York is a very big city", "en")] * 9


def brute_force(top):
    counts, sizes = defaultdict(Counter), Counter()
    for words, lang in ROWS:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda letter: letter[0].lower(), words or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(found)
            for length in range(1, 6):
                counts[lang].update(zip(*(found[k:] for k in range(length))))
    rows = []
    for lang, f in counts.items():
        often = {phrase: n for phrase, n in f.items() if len(phrase) > 1 and n >= LEAST}
        ranked = []
        for phrase, a in often.items():
            inside = (phrase == other[i : i + len(phrase)] for other, n in often.items() if len(other) > len(phrase) and n >= a for i in range(len(other)))
            if not any(inside):
                cuts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((1000 * a * sizes[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        rows += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], start=1)]
    return sorted(rows)


@pytest.mark.parametrize("shards, block_words, places", [(3, 1 << 18, 1 << 22), (2, 50, 4)])
def test_collocations_match_brute_force(spark, monkeypatch, shards, block_words, places):
    """Also with small blocks, and with so few places that most phrases share one."""
    docs = spark.createDataFrame([(*row, "clash") for row in ROWS], "text string, lang string, phrase string").repartition(3)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
    frequent = phrases.frequent_phrases(docs, least_count=LEAST, shards=shards, places=places)
    found = phrases.collocations(*frequent, top=30)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(30)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(*phrases.frequent_phrases(docs)).count() == 0


def test_long_phrases_of_many_different_words_are_told_apart():
    """Codes of five words don't fit one number when a block has many different words."""
    codes = np.array([*range(2, 40_000), *range(2, 40_000)], np.int32)
    first, counts = phrases._distinct(codes, np.arange(39_990), 5, 40_000)
    assert len(first) == 39_990 and set(counts) == {1}
    at = np.concatenate([np.arange(39_990), np.arange(39_990) + 39_998])
    assert set(phrases._distinct(codes, at, 5, 40_000)[1]) == {2}
