"""Past runs repeated on the data each of them saw, all in one plan.

The run date becomes a series key. Raw rows are first summed per date and first run that could
see them; only those sums are copied to the runs that read them, so the cost of many runs does
not multiply the raw table. The feature plan then treats every run as a series of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nowcast.functions.metrics import METRICS, sum_or_zero, truncate_metric
from nowcast.operators.aggregates import latest_value
from nowcast.operators.filters import in_date_range, keep_label_ignoring_case, keep_labels
from nowcast.operators.joins import attach_baseline
from nowcast.plans.features import feature_table
from nowcast.plans.scoring import LinearModel, score
from nowcast.session import reliable_checkpoint

RUN = "run_date"


def first_run(loaded_at: str, run_hour: int) -> Column:
    """The first day whose run, at ``run_hour``, comes at or after a load time."""
    just_before = f"{loaded_at} - make_dt_interval(0, {run_hour}, 0, 0.000001)"
    return F.date_add(F.expr(f"to_date({just_before})"), 1)


def _seen_by_runs(
    rows: DataFrame, source_name: str, last_run: Column, first: dt.date, last: dt.date, run_hour: int
) -> DataFrame:
    """Sums per run, label and date, and whether a metric was missing among the summed rows.

    A run reads dates before its own, up to ``last_run`` of the date.
    """
    missing = F.lit(False)
    for m in METRICS:
        missing |= truncate_metric(m).isNull()
    sums = (
        keep_label_ignoring_case(rows, source_name)
        .groupBy("date", "origin", first_run("loaded_at", run_hour).alias("visible"))
        .agg(*[sum_or_zero(truncate_metric(m)).alias(m) for m in METRICS], F.bool_or(missing).alias("missing"))
    )
    begin = F.greatest("visible", F.date_add("date", 1), F.lit(first))
    end = F.least(last_run, F.lit(last))
    return reliable_checkpoint(sums.where(begin <= end).withColumn(RUN, F.explode(F.sequence(begin, end))))


def backfill(
    daily: DataFrame,
    month_to_date: DataFrame,
    monthly: DataFrame,
    model: LinearModel,
    source_name: str,
    allowed: Iterable[str],
    first: dt.date,
    last: dt.date,
    history_start: dt.date,
    run_hour: int,
) -> DataFrame:
    """Every run's figure per date beside the one left published, for runs from ``first`` to ``last``.

    A run with a missing metric among its inputs fails alone: it gives one row with only its run
    date and publishes nothing. The published figure of a date is that of the latest run that
    scored it. The model may name only features built from sums, not medians or label counts.
    """
    unsuited = [f for f in model.features if f.startswith(("sessions_median", "origins"))]
    if unsuited:
        raise ValueError(f"a backfill has no values for {', '.join(unsuited)}")
    allowed = list(allowed)

    def seen(rows: DataFrame, last_run: Column) -> DataFrame:
        return _seen_by_runs(rows, source_name, last_run, first, last, run_hour)

    inputs = [
        seen(daily, F.last_day("date")),
        # A run reads from three months before its date; clamped days can add a few runs.
        seen(month_to_date, F.last_day(F.add_months("date", 3))).where(F.add_months(RUN, -3) <= F.col("date")),
        seen(in_date_range(monthly, history_start, last), F.lit(last)),
    ]
    failed = inputs[0].where("missing").select(RUN)
    for table in inputs[1:]:
        failed = failed.union(table.where("missing").select(RUN))
    failed = failed.distinct()

    features = feature_table(*inputs, keys=[RUN], allowed=allowed, columns=model.features)
    scored = attach_baseline(score(features, model), latest_value(keep_labels(inputs[2], allowed), [RUN]), [RUN])
    figures = scored.join(failed, RUN, "left_anti").select(
        RUN, "date", (F.col("baseline") + F.col("prediction")).alias("predicted_users")
    )
    # A date is scored only by the runs of its month, so a window partition stays small.
    runs_of_date = Window.partitionBy("date").orderBy(RUN).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    published = figures.withColumn("published_users", F.last("predicted_users").over(runs_of_date))
    return published.withColumn("drift", F.col("predicted_users") - F.col("published_users")).unionByName(
        failed, allowMissingColumns=True
    )
