"""Language identification on made-up texts: held-out accuracy, rejection and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nowcast.llm import languages

draw = random.Random(3)
SYLLABLES = {"north": "ka lo mi ne ru sta".split(), "south": "çe ba ia oue tal zzi".split(), "east": "жа ло ми но ру стa".split()}


def sentence(lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(sentence(lang, draw.randint(5, 60)), lang, "clash") for lang in SYLLABLES for _ in range(60)]
    rows += [(None, "north", ""), ("ka lo", None, ""), ("123 !", "south", ""), (sentence("north", 20_000), "north", "")] + rows[:1] * 40
    return languages.learn(spark.createDataFrame(rows, "text string, lang string, score string").repartition(3))


def test_held_out_texts_are_recognised(model):
    texts = [(lang, sentence(lang, 12)) for lang in SYLLABLES for _ in range(50)]
    found = list(model.predict(text for _, text in texts))
    assert np.mean([lang == predicted for (lang, _), (predicted, _, _) in zip(texts, found)]) >= 0.98
    assert all(0 < score <= 1 for _, score, _ in found)
    assert np.mean([accepted for _, _, accepted in found]) > 0.8


def test_texts_unlike_any_language_are_not_accepted(model):
    ((lang, score, accepted),) = model.predict(["wxyq qyxw hhgf fdgh " * 30])
    assert lang in SYLLABLES and score < 0.5 and not accepted


def test_odd_rows_have_defined_results(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + 3 = ?!\n"), (4, "KA LO"), (4, "ka, lo"), (None, "ж"), (5, "lo " * 700_000)]
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("lang", F.lit("clash"))
    found = [row.found for row in docs.select(languages.identify(F.col("text"), model).alias("found")).collect()]
    assert [tuple(row) for row in found[:3]] == [("und", 0.0, False)] * 3
    assert [row.lang for row in found[3:]] == ["north", "north", "east", "north"] and found[3] == found[4]
    assert docs.limit(0).select(languages.identify(F.col("text"), model)).count() == 0


def test_without_labelled_texts_no_language_is_known(spark):
    nothing = languages.learn(spark.createDataFrame([("ka lo", None), (None, "north")], "text string, lang string"))
    assert list(nothing.predict(["ka lo", None])) == [("und", 0.0, False)] * 2


def test_long_texts_count_every_n_gram_once(monkeypatch):
    text = sentence("south", 500)
    whole = languages.gram_counts(text)
    monkeypatch.setattr(languages, "BLOCK_CHARS", 7)
    assert (languages.gram_counts(text) == whole).all()
    letters = len(" ".join(text.split())) + 2
    assert whole.sum() == 3 * letters - 3
