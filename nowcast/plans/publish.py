"""The live run: extract, build features, score, and publish daily and monthly results.

A run as of a day reads the current month of daily rows, three months of month-to-date rows
and the monthly history, all ending the day before. It scores the month's days, adds the
baseline (the users on the newest monthly date read) and publishes:

* a day table keyed by ``yyyyMMdd`` text with the predicted month total as scored that day;
* a month table keyed by the integer ``yyyymm`` with the truncated mean of the month's first
  seven scored days.

Both tables are upserted, so rerunning a day replaces its rows and leaves the rest. ``as_of``
and ``run_ts`` are parameters: the clock is never read, and an old month can be rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.functions.calendar import audit_stamp, day_key
from nowcast.operators.aggregates import latest_value
from nowcast.operators.filters import (
    RunWindow,
    cast_metrics_strict,
    in_date_range,
    keep_label_ignoring_case,
    keep_labels,
    run_window,
)
from nowcast.operators.joins import attach_baseline
from nowcast.plans.features import feature_table
from nowcast.plans.scoring import add_baseline, predict_outputs, score
from nowcast.session import reliable_checkpoint
from nowcast.sources import sinks


@dataclass(frozen=True)
class RunInputs:
    daily: DataFrame
    month_to_date: DataFrame
    monthly: DataFrame


def extract(
    daily: DataFrame,
    month_to_date: DataFrame,
    monthly: DataFrame,
    source_name: str,
    window: RunWindow,
) -> RunInputs:
    """The rows one run reads: the source-side label filter, each input's date range, and
    metrics cast to whole numbers (a missing metric fails the run)."""

    def pick(df: DataFrame, bounds) -> DataFrame:
        rows = in_date_range(df, *bounds)
        return cast_metrics_strict(keep_label_ignoring_case(rows, source_name))

    return RunInputs(pick(daily, window.daily), pick(month_to_date, window.month_to_date), pick(monthly, window.monthly))


def score_run(
    inputs: RunInputs,
    model,
    keys: Sequence[str],
    allowed: Iterable[str],
    first_days: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Scored month and day rows of one run: ``(*keys, year_month, value)`` and
    ``(*keys, date, value)`` where value = baseline + predicted change.

    The baseline is the users summed on the newest monthly date, whether or not that month has
    closed. ``model`` is anything :func:`nowcast.plans.scoring.score` accepts.
    """
    keys = list(keys)
    wanted = list(model.features) if hasattr(model, "features") else None
    feats = feature_table(
        inputs.daily, inputs.month_to_date, inputs.monthly, keys=keys, allowed=allowed, columns=wanted
    )
    scored = score(feats, model)
    base = latest_value(keep_labels(inputs.monthly, allowed), keys)
    # Both tables derive from these rows: scored once, and before anything is written.
    scored = reliable_checkpoint(add_baseline(attach_baseline(scored, base, keys), output="value"))
    return predict_outputs(scored, keys, value="value", n=first_days)


def shape_results(month: DataFrame, day: DataFrame, run_ts: str, value_column: str) -> tuple[DataFrame, DataFrame]:
    """Published columns: ``ukey, <value_column>, created_at`` for months and days."""
    month_rows = month.select(
        F.col("year_month").cast("int").alias("ukey"),
        F.col("value").cast("long").alias(value_column),
        audit_stamp(run_ts).alias("created_at"),
    )
    day_rows = day.select(
        day_key("date").alias("ukey"),
        F.col("value").cast("double").alias(value_column),
        audit_stamp(run_ts).alias("created_at"),
    )
    return month_rows, day_rows


def run(
    daily: DataFrame,
    month_to_date: DataFrame,
    monthly: DataFrame,
    model,
    as_of: dt.date,
    run_ts: str,
    source_name: str,
    allowed: Iterable[str],
    value_column: str,
    offset_days: int = 0,
    history_start: dt.date = dt.date(2021, 1, 1),
    first_days: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Month and day result rows of the live run for one series."""
    allowed = list(allowed)
    inputs = extract(daily, month_to_date, monthly, source_name, run_window(as_of, offset_days, history_start))
    month, day = score_run(inputs, model, [], allowed, first_days=first_days)
    return shape_results(month, day, run_ts, value_column)


def publish(
    spark: SparkSession,
    month_rows: DataFrame,
    day_rows: DataFrame,
    catalog: DataFrame,
    month_table: str,
    day_table: str,
    month_path: str,
    day_path: str,
) -> None:
    """Check both results against the catalogued columns, then upsert the month and the days.

    A column mismatch raises before anything is written.
    """
    sinks.check_columns(month_rows, catalog, month_table)
    sinks.check_columns(day_rows, catalog, day_table)
    sinks.upsert(spark, month_rows, month_path, "ukey", month_period())
    sinks.upsert(spark, day_rows, day_path, "ukey", day_period())


def month_period(ukey_column: str = "ukey"):
    """Partition value of a month result key."""
    return F.col(ukey_column).cast("string")


def day_period(ukey_column: str = "ukey"):
    """Partition value of a day result key: its ``yyyyMM`` prefix."""
    return F.substring(F.col(ukey_column), 1, 6)

