"""Feature tables and training tables.

The live feature table has one row per series and date, 94 feature columns plus the series
keys, built from three raw inputs:

* daily rows -> daily rollup (sums, median sessions, distinct labels) -> month lags ->
  calendar fields, running sums, rolling block, month trend;
* month-to-date rows -> the same rollup and rolling block, suffixed ``_partial``, joined on
  series and date;
* comparisons between the daily and month-to-date values and with the same day last month.

Shuffles: one partial+final aggregation per raw input (the only operators that touch raw
rows), then small shuffles over the rolled-up tables (one row per series and date). Every
rolling feature of one side shares one window specification, so each side has one
Exchange + Sort + Window. Column pruning removes the window expressions a caller does not
select, and the joins that only feed unselected columns are left out altogether.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nowcast.functions.calendar import days_to_month_end, frac_of_month, month_of_year, weekday
from nowcast.functions.metrics import METRICS, damped_ratio, safe_div
from nowcast.operators.aggregates import daily_rollup, monthly_total
from nowcast.operators.filters import keep_known_labels, keep_labels, with_truncated_metrics
from nowcast.operators.joins import attach_partial, attach_target, month_lags, same_day_last_month
from nowcast.operators.windows import (
    ROLLING_METRICS,
    month_window,
    rolling_columns,
    rolling_columns_basic,
    running_sum,
    target_diff,
)

ROLLUP_COLUMNS = ("users", "sessions", "sessions_median", "pageviews", "origins")
LAG_COLUMNS = ("users_d1", "users_d2", "users_d3")
CALENDAR_COLUMNS = ("frac_of_month", "cum_sum_users", "cum_sum_sessions", "weekday", "month", "days_end_month")
TREND_COLUMNS = ("delta_d1_d2", "delta_d2_d3", "r_delta_d1_d2", "r_delta_d2_d3")
LAST_MONTH_COLUMNS = ("partial_today_vs_lastmonth", "partial_today_vs_lastmonth_ratio", "total_m0_vs_partial")


def rolling_names(metrics: Sequence[str] = ROLLING_METRICS) -> list[str]:
    """Names of the live rolling block, in column order."""
    names = []
    for m in metrics:
        names += [f"{m}_diff_7d", f"{m}_diff_3d", f"{m}_diff_1d"]
        names += [f"{m}_median_window_7d", f"{m}_cv_window_7d", f"{m}_median_window_3d", f"{m}_cv_window_3d"]
    return names


def feature_names() -> list[str]:
    """The 94 columns of the live feature table, in order (series keys come before them)."""
    partial = [f"{c}_partial" for c in (*ROLLUP_COLUMNS, *rolling_names())]
    versus = []
    for c in ROLLUP_COLUMNS:
        versus += [f"{c}_daily_vs_partial", f"{c}_daily_vs_partial_div"]
    return [
        "year_month",
        "date",
        *ROLLUP_COLUMNS,
        *LAG_COLUMNS,
        *CALENDAR_COLUMNS,
        *rolling_names(),
        *TREND_COLUMNS,
        *partial,
        *versus,
        *LAST_MONTH_COLUMNS,
    ]


def basic_feature_names() -> list[str]:
    """The 40 columns of the older variants' feature table, in order."""
    rolling = []
    for m in ROLLING_METRICS:
        rolling += [f"{m}_diff", f"{m}_median_window7d", f"{m}_cv_window7d"]
    for m in ROLLING_METRICS:
        rolling += [f"{m}_median_window3d", f"{m}_cv_window3d"]
    return ["year_month", "date", *ROLLUP_COLUMNS, *LAG_COLUMNS, *CALENDAR_COLUMNS, *rolling, *TREND_COLUMNS]


def clean_input(
    df: DataFrame, allowed: Iterable[str] | None, label: str = "origin", keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the series' rows with their keys, and truncate metrics to whole numbers.

    ``allowed`` is an exact allow-list of labels; ``None`` keeps every non-NULL label (each
    label its own series when ``label`` is among the keys).
    """
    kept = keep_known_labels(df, label) if allowed is None else keep_labels(df, allowed, label)
    return with_truncated_metrics(kept.select(*[k for k in keys if k != label], label, "date", *METRICS))


def calendar_columns(keys: Sequence[str], true_month_length: bool = False) -> list[Column]:
    w = month_window(keys)
    return [
        frac_of_month("date", true_month_length).alias("frac_of_month"),
        running_sum("users", w).alias("cum_sum_users"),
        running_sum("sessions", w).alias("cum_sum_sessions"),
        weekday("date").alias("weekday"),
        month_of_year("date").alias("month"),
        days_to_month_end("date").alias("days_end_month"),
    ]


def trend_columns() -> list[Column]:
    return [
        (F.col("users_d1") - F.col("users_d2")).alias("delta_d1_d2"),
        (F.col("users_d2") - F.col("users_d3")).alias("delta_d2_d3"),
        safe_div("users_d1", "users_d2").alias("r_delta_d1_d2"),
        safe_div("users_d2", "users_d3").alias("r_delta_d2_d3"),
    ]


def _daily_base(
    daily: DataFrame, monthly: DataFrame, keys: Sequence[str], allowed, label: str, median: bool = True
) -> DataFrame:
    rolled = daily_rollup(clean_input(daily, allowed, label, keys), keys, label, median)
    totals = monthly_total(clean_input(monthly, allowed, label, keys), keys)
    return month_lags(rolled, totals, keys)


def feature_table(
    daily: DataFrame,
    month_to_date: DataFrame,
    monthly: DataFrame,
    keys: Sequence[str] = (),
    allowed: Iterable[str] | None = None,
    label: str = "origin",
    columns: Sequence[str] | None = None,
    true_month_length: bool = False,
    last_month_from: str = "daily",
) -> DataFrame:
    """The live feature table: ``*keys`` then the 94 columns of :func:`feature_names`.

    ``columns`` restricts the output to some feature columns (keys, ``year_month`` and ``date``
    are always kept); joins needed only by unselected columns are skipped.
    ``last_month_from="month_to_date"`` looks the same day last month up in the month-to-date
    series instead of the daily series (a live run holds only the current month of daily
    rows, so the default lookup finds nothing there).
    """
    keys = list(keys)
    wanted = list(feature_names()) if columns is None else list(columns)
    wanted_set = set(wanted)
    need_partial = any(c.endswith("_partial") or "_daily_vs_partial" in c for c in wanted_set) or bool(
        wanted_set & set(LAST_MONTH_COLUMNS)
    )
    need_last_month = bool(wanted_set & set(LAST_MONTH_COLUMNS))
    need_median = any(c.startswith("sessions_median") for c in wanted_set)

    x = _daily_base(daily, monthly, keys, allowed, label, need_median)
    if need_partial:
        partial_rolled = daily_rollup(clean_input(month_to_date, allowed, label, keys), keys, label, need_median)
        x = attach_partial(x, partial_rolled.select("*", *rolling_columns(keys)), keys)
    if need_last_month:
        if last_month_from == "daily":
            x = same_day_last_month(x, keys, "users_partial")
        elif last_month_from == "month_to_date":
            lookup = partial_rolled.select(*keys, F.col("date").alias("prev_date"),
                                           F.col("users").alias("users_partial_prev"))
            x = x.withColumn("prev_date", F.add_months("date", -1)).join(lookup, [*keys, "prev_date"], "left")
        else:
            raise ValueError(f"unknown last-month source: {last_month_from}")

    # The daily block comes last: the lookup above moves rows that lack its columns, and leaves
    # them partitioned as these windows need them.
    x = x.select("*", *calendar_columns(keys, true_month_length), *rolling_columns(keys), *trend_columns())
    if need_partial:
        versus = []
        for c in ROLLUP_COLUMNS:
            versus.append((F.col(c) - F.col(f"{c}_partial")).alias(f"{c}_daily_vs_partial"))
            versus.append(damped_ratio(c, f"{c}_partial").alias(f"{c}_daily_vs_partial_div"))
        x = x.select("*", *versus)
    if need_last_month:
        change = F.col("users_partial_prev") - F.col("users_partial")
        x = x.select(
            "*",
            change.alias("partial_today_vs_lastmonth"),
            safe_div(F.col("users_partial"), change).alias("partial_today_vs_lastmonth_ratio"),
            safe_div("users_partial", "users_d1").alias("total_m0_vs_partial"),
        )

    ordered = [c for c in feature_names() if c in wanted_set or c in ("year_month", "date")]
    return x.select(*keys, *ordered)


def feature_table_basic(
    daily: DataFrame,
    monthly: DataFrame,
    keys: Sequence[str] = (),
    allowed: Iterable[str] | None = None,
    label: str = "origin",
) -> DataFrame:
    """The older variants' feature table: ``*keys`` then the 40 columns of
    :func:`basic_feature_names`; no month-to-date input, lag-3 differences and full-frame
    rolling variation."""
    keys = list(keys)
    base = _daily_base(daily, monthly, keys, allowed, label)
    return base.select(
        *keys,
        "year_month",
        "date",
        *ROLLUP_COLUMNS,
        *LAG_COLUMNS,
        *calendar_columns(keys),
        *rolling_columns_basic(keys),
        *trend_columns(),
    )


def monthly_targets(monthly: DataFrame, keys: Sequence[str] = (), allowed: Iterable[str] | None = None,
                    label: str = "origin") -> DataFrame:
    """Per series and month: ``y`` total users and ``y_diff`` change from the previous month present."""
    return target_diff(monthly_total(clean_input(monthly, allowed, label, keys), keys), list(keys))


def training_table(
    features: DataFrame,
    monthly: DataFrame,
    keys: Sequence[str] = (),
    allowed: Iterable[str] | None = None,
    label: str = "origin",
) -> DataFrame:
    """Features plus each month's ``y`` and ``y_diff`` labels (NULL where the month has no
    monthly row)."""
    return attach_target(features, monthly_targets(monthly, keys, allowed, label), list(keys))
