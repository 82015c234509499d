"""Past runs over a few made-up rows: what a run sees, which runs fail, and what stays published."""

from __future__ import annotations

import datetime as dt

import pytest

from nowcast.plans.backfill import backfill
from nowcast.plans.scoring import LinearModel
from nowcast.sources.tables import TRAFFIC_SCHEMA

MODEL = LinearModel("sum", 0.0, (("cum_sum_users", 1.0),))


def traffic(spark, rows):
    """Rows of (date, users, load time), or with another label as a fourth value."""
    full = [
        (dt.date.fromisoformat(date), *(label or ["Net"]), 1, None, users, 1.0, 1.0, dt.datetime.fromisoformat(loaded))
        for date, users, loaded, *label in rows
    ]
    return spark.createDataFrame(full, TRAFFIC_SCHEMA)


def figures(spark, daily, mtd=(), monthly=(("2024-01-01", 1000.0, "2024-02-01 05:00"),), model=MODEL):
    tables = [traffic(spark, rows) for rows in (daily, mtd, monthly)]
    found = backfill(*tables, model, "net", ["Net"], dt.date(2024, 2, 1), dt.date(2024, 2, 5), dt.date(2021, 1, 1), 6)
    return {(row.run_date.day, row.date and row.date.day): (row.predicted_users, row.published_users) for row in found.collect()}


def test_a_run_sees_rows_loaded_by_its_hour(spark):
    daily = [("2024-02-01", 10.0, "2024-02-02 06:00:00"), ("2024-02-01", 5.0, "2024-02-04 06:00:01"), ("2024-02-03", 1.0, "2024-02-04 03:00")]
    assert figures(spark, daily) == {
        (2, 1): (1010.0, 1015.0), (3, 1): (1010.0, 1015.0), (4, 1): (1010.0, 1015.0), (5, 1): (1015.0, 1015.0),
        (4, 3): (1011.0, 1016.0), (5, 3): (1016.0, 1016.0),
    }


def test_only_runs_that_read_a_missing_metric_fail(spark):
    daily = [("2024-02-01", 10.0, "2024-02-02 05:00")]
    # A month-to-date row of 3 November is read until 3 February; its label differs only in case.
    mtd = [("2023-11-03", None, "2024-02-03 05:00", "NET")]
    assert figures(spark, daily, mtd) == {
        (2, 1): (1010.0, 1010.0), (3, None): (None, None), (4, 1): (1010.0, 1010.0), (5, 1): (1010.0, 1010.0),
    }


def test_no_rows_and_no_baseline(spark):
    assert figures(spark, []) == {}
    assert figures(spark, [("2024-02-04", 1.0, "2024-02-05 05:00")], monthly=()) == {(5, 4): (None, None)}


def test_features_that_sums_cannot_give_are_refused(spark):
    with pytest.raises(ValueError, match="sessions_median"):
        figures(spark, [], model=LinearModel("median", 0.0, (("sessions_median", 1.0),)))
