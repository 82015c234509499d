"""Mixing rates on made-up domain probabilities."""

from __future__ import annotations

import logging
import random

import pytest
from pyspark.sql import functions as F

from nowcast.llm import mixing

draw = random.Random(8)


@pytest.fixture(scope="module")
def scored(spark):
    """Documents that mostly belong to one domain: 80 % clean, 15 % toxic, 5 % poor."""
    rows = []
    for _ in range(4000):
        sure = draw.uniform(0.99, 1.0)
        posteriors = [(1 - sure) / 2] * 3
        posteriors[draw.choices(range(3), (80, 15, 5))[0]] = sure
        rows.append((draw.randint(1, 500), posteriors))
    return spark.createDataFrame(rows, "tokens long, posteriors array<double>").repartition(3).cache()


@pytest.mark.parametrize("targets", [{"clean": 0.95, "toxic": 0.05}, {"clean": 0.9, "toxic": 0.05, "poor": 0.05}, {"clean": 0.5, "toxic": 0.1, "poor": 0.4}])
def test_shares_reach_their_targets_without_repeating_documents(scored, targets):
    rate = mixing.fit_rates(scored, most=1.0, targets=targets)
    totals = scored.select("*", rate.alias("rate")).agg(
        *[F.sum(F.col("rate") * F.col("tokens") * F.col("posteriors")[k]) for k in range(3)], F.min("rate"), F.max("rate")
    ).first()
    for name, total in zip(mixing.TARGETS, totals):
        assert abs(total / sum(totals[:3]) - targets.get(name, 0)) < 0.011
    assert totals[3] >= 0 and totals[4] <= 1


def test_a_target_out_of_reach_is_reported(spark, caplog):
    clean_only = spark.createDataFrame([(10, [0.98, 0.01, 0.01])] * 20, "tokens long, posteriors array<double>")
    with caplog.at_level(logging.WARNING, logger=mixing.__name__):
        mixing.fit_rates(clean_only, targets={"clean": 0.5, "toxic": 0.5})
    assert "instead of" in caplog.text


def test_mixing_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "one two", "x"), (None, "one", "x")], "doc_id long, text string, tokens string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.choose(docs, labels).columns == docs.columns
    assert mixing.choose(docs.limit(0), labels).count() == 0
