"""Window features over a series' daily rows.

Frames count rows, not days, end at the current row and restart every month: a missing date
stretches the frame instead of being filled. All expressions share one window specification
(``partitionBy(*keys, "year_month").orderBy("date")``), so a whole block of features plans
as one Exchange, one Sort and one Window operator. A partition holds at most 31 rows (one per
day of one series' month), so no window partition can grow with the data or skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nowcast.functions.metrics import safe_div

ROLLING_METRICS = ("users", "sessions", "sessions_median", "pageviews")


def month_window(keys: Sequence[str], order: str = "date") -> WindowSpec:
    """Rows of one series and month, ordered by date."""
    return Window.partitionBy(*keys, "year_month").orderBy(order)


def _frame(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(1 - n, Window.currentRow)


def running_sum(c: str, w: WindowSpec) -> Column:
    """Sum from the month's first row through the current row."""
    return F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def lag_diff(c: str, n: int, w: WindowSpec) -> Column:
    """Value minus the value ``n`` rows earlier in the month; NULL for the first ``n`` rows."""
    return F.col(c) - F.lag(c, n).over(w)


def rolling_median(c: str, n: int, w: WindowSpec) -> Column:
    """Exact median of the non-NULL values among the last ``n`` rows; NULL unless all ``n`` are set.

    The exact ``percentile`` aggregate evaluated over the row frame (for an even count it
    averages the middle pair); it stays a JVM expression.
    """
    frame = _frame(w, n)
    return F.when(F.count(c).over(frame) == n, F.percentile(F.col(c), 0.5).over(frame).cast("double"))


def rolling_cv(c: str, n: int, w: WindowSpec, min_rows: int = 1) -> Column:
    """Sample standard deviation over mean of the last up to ``n`` rows.

    NULL for a single value (the sample deviation is undefined) or a zero mean. With
    ``min_rows=n`` only full frames give a value, the older variants' definition.
    """
    frame = _frame(w, n)
    cv = safe_div(F.stddev_samp(c).over(frame), F.avg(c).over(frame))
    if min_rows <= 1:
        return cv
    return F.when(F.count(c).over(frame) >= min_rows, cv)


@dataclass(frozen=True)
class RollingNames:
    """Column naming of a rolling block."""

    diff: str = "{m}_diff_{n}d"
    median: str = "{m}_median_window_{n}d"
    cv: str = "{m}_cv_window_{n}d"


def rolling_columns(
    keys: Sequence[str],
    metrics: Sequence[str] = ROLLING_METRICS,
    diffs: Sequence[int] = (7, 3, 1),
    windows: Sequence[int] = (7, 3),
    names: RollingNames = RollingNames(),
    suffix: str = "",
) -> list[Column]:
    """The live variant's rolling block: per metric, the lag differences, then median and
    variation for each window size. 28 columns for the default four metrics."""
    w = month_window(keys)
    cols: list[Column] = []
    for m in metrics:
        for n in diffs:
            cols.append(lag_diff(m, n, w).alias(names.diff.format(m=m, n=n) + suffix))
        for n in windows:
            cols.append(rolling_median(m, n, w).alias(names.median.format(m=m, n=n) + suffix))
            cols.append(rolling_cv(m, n, w).alias(names.cv.format(m=m, n=n) + suffix))
    return cols


def rolling_columns_basic(keys: Sequence[str], metrics: Sequence[str] = ROLLING_METRICS, lag: int = 3) -> list[Column]:
    """The older variants' rolling block (20 columns).

    Per metric ``{m}_diff`` (lag 3), ``{m}_median_window7d``, ``{m}_cv_window7d``; then per metric
    ``{m}_median_window3d``, ``{m}_cv_window3d``. Variation uses full frames only.
    """
    w = month_window(keys)
    cols: list[Column] = []
    for m in metrics:
        cols.append(lag_diff(m, lag, w).alias(f"{m}_diff"))
        cols.append(rolling_median(m, 7, w).alias(f"{m}_median_window7d"))
        cols.append(rolling_cv(m, 7, w, min_rows=7).alias(f"{m}_cv_window7d"))
    for m in metrics:
        cols.append(rolling_median(m, 3, w).alias(f"{m}_median_window3d"))
        cols.append(rolling_cv(m, 3, w, min_rows=3).alias(f"{m}_cv_window3d"))
    return cols


def with_rolling_features(df: DataFrame, keys: Sequence[str], metrics: Sequence[str] = ROLLING_METRICS,
                          suffix: str = "") -> DataFrame:
    """Append the 28-column rolling block to a daily series table."""
    return df.select("*", *rolling_columns(keys, metrics, suffix=suffix))


def target_diff(monthly_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series and month: ``y`` (total users) and ``y_diff``, the change from the previous
    month *present* in the table (not necessarily the calendar month before)."""
    w = Window.partitionBy(*keys).orderBy("year_month")
    return monthly_totals.select(
        *keys,
        "year_month",
        F.col("users_total").alias("y"),
        (F.col("users_total") - F.lag("users_total").over(w)).alias("y_diff"),
    )


def first_n_per_month(df: DataFrame, keys: Sequence[str], n: int = 7) -> DataFrame:
    """The ``n`` earliest rows of each series' month with their rank (dates present, not days)."""
    w = month_window(keys)
    return df.withColumn("rank_in_month", F.row_number().over(w)).where(F.col("rank_in_month") <= n)
