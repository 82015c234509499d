"""Ranked search against a plain scoring of every document for every item; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from nowcast.llm import ranking

draw = random.Random(9)
WORDS = ["river", "Stone", "Über", "light", "a", "A1", "of", "walks", "x²", "日本", "old", "bridge"]
TEXTS = [None, "", " .,- ", "river", "RIVER, river!", "a_b", "stone " * 40_000, "é", "É"]
TEXTS += [" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(60)]
TEXTS += [TEXTS[-1]] * 15
ITEMS = [(1, "river stone"), (2, "river river OLD"), (3, None), (4, ""), (5, "absent"), (6, "über a1 x² 日本 é"), (6, "bridge"), (7, TEXTS[-1]), (7, TEXTS[-1]), (None, "light")]


def words_of(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(best):
    docs = {i: Counter(words_of(text)) for i, text in enumerate(TEXTS)}
    many, length = sum(map(bool, docs.values())), sum(counts.total() for counts in docs.values())
    holding = Counter(term for counts in docs.values() for term in counts)
    rows = []
    for item, text in set(ITEMS):
        scores = []
        for i, counts in docs.items():
            m = 25 + 75 * counts.total() * many // length
            score = sum(
                math.floor(1000 * math.log((2 * many + 2) / (2 * holding[term] + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
                for term in words_of(text) if term in counts
            )
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], start=1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("best, block_terms", [(10, 1_000_000), (3, 4)])
def test_best_documents_match_a_plain_scoring(spark, best, block_terms):
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], "doc_id long, text string, score string").repartition(4)
    items = spark.createDataFrame([(*item, 1) for item in ITEMS], "item_id long, text string, rank int")
    found = ranking.search(docs, items, best=best, block_terms=block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(best)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "river old"), (3, "river"), (3, "river")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "river old")], "item_id string, text string")
    assert [(row.item_id, row["rank"], row.doc_id) for row in ranking.search(docs, items).orderBy("rank").collect()] == [("q", 1, 3), ("q", 2, 3)]
    assert ranking.search(docs.limit(0), items).count() == 0
    assert ranking.search(docs, items.limit(0)).count() == 0
