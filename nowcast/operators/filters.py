"""Row filters and projections over raw traffic rows.

Filters test the raw columns (``isin`` on the stored label, date ranges, load times) so they
reach the Parquet scan as pushed filters; bucketing a label first and comparing the bucket
would hide the predicate from the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nowcast.functions.metrics import METRICS, require_whole, truncate_metric
from nowcast.functions.text import OTHER_BUCKET, bucket_label, equals_ignoring_case, starts_in_any_case, strip_quotes


def keep_labels(df: DataFrame, allowed: Iterable[str], column: str = "origin") -> DataFrame:
    """Keep rows whose label equals an allow-list entry exactly; NULL is dropped."""
    return df.where(F.col(column).isin(list(allowed)))


def keep_known_labels(df: DataFrame, column: str = "origin") -> DataFrame:
    """Keep rows with a non-NULL label, each label its own series."""
    return df.where(F.col(column).isNotNull())


def keep_label_ignoring_case(df: DataFrame, name: str, column: str = "origin") -> DataFrame:
    """Keep rows whose label equals ``name`` ignoring letter case and trailing blanks."""
    return df.where(starts_in_any_case(column, name) & equals_ignoring_case(column, name))


def normalize_labels(
    df: DataFrame, allowed: Sequence[str], column: str = "origin", other: str = OTHER_BUCKET
) -> DataFrame:
    """Replace every label outside the case-sensitive allow-list, NULL included, by ``other``."""
    return df.withColumn(column, bucket_label(column, allowed, other))


def keep_bucket(
    df: DataFrame, name: str, allowed: Sequence[str], column: str = "origin", other: str = OTHER_BUCKET
) -> DataFrame:
    """Rows whose bucketed label equals ``name``, with the label replaced by its bucket.

    Written on the raw column so the predicate is pushed to the scan: an allow-listed name is
    an exact match, and the bucket name itself selects everything outside the list.
    """
    allowed = list(allowed)
    if name in allowed:
        kept = df.where(F.col(column) == F.lit(name))
    elif name == other:
        kept = df.where(F.col(column).isNull() | ~F.col(column).isin(allowed))
    else:
        kept = df.where(F.lit(False))
    return kept.withColumn(column, bucket_label(column, allowed, other))


def in_date_range(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Keep rows whose date lies in ``[start, end]``, both ends included."""
    return df.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def loaded_by(df: DataFrame, as_of_load, column: str = "loaded_at") -> DataFrame:
    """The table as it stood at a load time: rows loaded at or before it, unchanged.

    Traffic tables only grow (restatements are new rows), so this reproduces exactly what an
    earlier run saw.
    """
    return df.where(F.col(column) <= F.lit(as_of_load).cast("timestamp_ntz"))


def with_truncated_metrics(df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Metrics as 64-bit whole numbers truncated toward zero; NULL and NaN become NULL."""
    return df.withColumns({m: truncate_metric(m) for m in metrics})


def cast_metrics_strict(df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Metrics as 64-bit whole numbers truncated toward zero; any NULL or NaN fails the query.

    The test is a filter, so it also covers metrics that the rest of the query doesn't read.
    """
    complete = F.lit(True)
    for m in metrics:
        complete &= require_whole(m, m).isNotNull()
    return df.where(complete).withColumns({m: require_whole(m, m) for m in metrics})


def clean_sink_values(df: DataFrame, text_columns: Sequence[str], number_columns: Sequence[str]) -> DataFrame:
    """Values made safe for a SQL text write.

    Text: apostrophes deleted, then the exact texts 'nan' and 'NaN' become NULL. Numbers: NaN
    becomes NULL. Idempotent: applying it twice equals applying it once.
    """
    cols = {}
    for c in text_columns:
        stripped = strip_quotes(c)
        cols[c] = F.when(stripped.isin("nan", "NaN"), F.lit(None).cast("string")).otherwise(stripped)
    for c in number_columns:
        cols[c] = F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))
    return df.withColumns(cols)


@dataclass(frozen=True)
class RunWindow:
    """Inclusive date ranges that one run reads from each input."""

    daily: tuple[dt.date, dt.date]
    month_to_date: tuple[dt.date, dt.date]
    monthly: tuple[dt.date, dt.date]


def run_window(as_of: dt.date, n: int = 0, history_start: dt.date = dt.date(2021, 1, 1)) -> RunWindow:
    """Date ranges of a run as of a day.

    All ranges end at ``as_of - 1 - n`` days. Daily rows start on the 1st of ``as_of``'s month,
    month-to-date rows three calendar months before ``as_of`` (day clamped), monthly rows at
    ``history_start``. On the 1st of a month the daily range is empty, so nothing is scored.
    """
    until = as_of - dt.timedelta(days=1 + n)
    month = as_of.month - 3
    year = as_of.year + (month - 1) // 12
    month = (month - 1) % 12 + 1
    last_day = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).day
    three_back = dt.date(year, month, min(as_of.day, last_day))
    return RunWindow(
        daily=(as_of.replace(day=1), until),
        month_to_date=(three_back, until),
        monthly=(history_start, until),
    )
