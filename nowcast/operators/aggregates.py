"""Grouped aggregations over traffic rows.

Each series is identified by ``keys`` (a list of columns, possibly empty). Aggregations are
plain ``groupBy().agg()`` calls with built-in functions, so Spark combines partial results on
the map side before the shuffle; a label holding a large share of the rows is spread across
reducers by its dates. Exact medians first count the rows of each value, which is a plain hash
aggregation, and then weigh the values by those counts, so raw rows are never sorted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from nowcast.functions.calendar import month_key
from nowcast.functions.metrics import METRICS, sum_or_zero


def merge_copies(df: DataFrame) -> DataFrame:
    """Equal rows merged into one where they are read, with their number as ``rows``.

    Only the rows of one Arrow batch are compared, so nothing is shuffled and hardly any memory is
    used. A row can still appear several times, but one that fills much of the table shrinks to one
    row a batch, which any later grouping by key can gather.
    """
    names = df.columns

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = pa.table(batch).group_by(names, use_threads=False).aggregate([([], "count_all")])
            yield from merged.select([*names, "count_all"]).rename_columns([*names, "rows"]).to_batches()

    return df.mapInArrow(merge, StructType([*df.schema.fields]).add("rows", LongType()))


def daily_sums(df: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per series and date, each metric summed over all rows (NULL skipped, all-NULL gives 0).

    Expects metrics already truncated to whole numbers.
    """
    return df.groupBy(*keys, "date").agg(*[sum_or_zero(m).alias(m) for m in metrics])


def daily_median(df: DataFrame, keys: Sequence[str], metric: str = "sessions") -> DataFrame:
    """Per series and date, the exact median of a metric across rows (mean of the middle pair)."""
    counts = df.groupBy(*keys, "date", metric).agg(F.count(F.lit(1)).alias("rows"))
    return counts.groupBy(*keys, "date").agg(weighted_median(metric, "rows").alias(f"{metric}_median"))


def weighted_median(value: str, rows: str) -> Column:
    """Exact median of values that each stand for a number of rows; NULL values are skipped."""
    return F.percentile(F.col(value), 0.5, F.col(rows)).cast("double")


def session_values(df: DataFrame, keys: Sequence[str], label: str = "origin") -> DataFrame:
    """Per series, date, label and number of sessions: users and pageviews summed, and ``rows``.

    These counts hold all that a daily rollup needs, so they can be kept current and added to.
    """
    return df.groupBy(*dict.fromkeys([*keys, "date", label]), "sessions").agg(
        F.sum("users").alias("users"), F.sum("pageviews").alias("pageviews"), F.count(F.lit(1)).alias("rows")
    )


def rollup_of_values(values: DataFrame, keys: Sequence[str], label: str = "origin") -> DataFrame:
    """The daily rollup of rows already counted by :func:`session_values`."""
    return _rollup(values, keys, label, F.col("sessions") * F.col("rows"), weighted_median("sessions", "rows"))


def daily_rollup(df: DataFrame, keys: Sequence[str], label: str = "origin", median: bool = True) -> DataFrame:
    """One row per series and date: month key, summed metrics, median sessions, distinct labels.

    Columns: ``*keys, year_month, date, users, sessions, sessions_median, pageviews, origins``.
    A caller that has no use for the median can switch it off: it is NULL then, and rows are
    summed per date at once.
    """
    if median:
        return rollup_of_values(session_values(df, keys, label), keys, label)
    return _rollup(df, keys, label, F.col("sessions"), F.lit(None).cast("double"))


def _rollup(df: DataFrame, keys: Sequence[str], label: str, sessions: Column, median: Column) -> DataFrame:
    # The label is constant within a series that it names, which saves a distinct stage.
    origins = F.lit(1).cast("long") if label in keys else F.count_distinct(label)
    return df.groupBy(*keys, "date").agg(
        sum_or_zero("users").alias("users"),
        sum_or_zero(sessions).alias("sessions"),
        median.alias("sessions_median"),
        sum_or_zero("pageviews").alias("pageviews"),
        origins.alias("origins"),
    ).select(*keys, month_key("date").alias("year_month"), "date", "users", "sessions", "sessions_median",
             "pageviews", "origins")


def monthly_total(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series and month key: users summed (all-NULL gives 0) and the number of rows.

    Only the year and month of ``date`` count, so a row dated the 20th counts like the 1st.
    """
    return df.groupBy(*keys, month_key("date").alias("year_month")).agg(
        sum_or_zero("users").alias("users_total"), F.count(F.lit(1)).alias("rows")
    )


def latest_value(df: DataFrame, keys: Sequence[str], metric: str = "users") -> DataFrame:
    """Per series, the newest date and the metric summed over the rows of that date.

    A top-1 by ``max_by`` on per-date sums; nothing is sorted or collected. An all-NULL
    newest date gives NULL.
    """
    per_date = df.groupBy(*keys, "date").agg(F.sum(metric).alias("value"))
    return per_date.groupBy(*keys).agg(
        F.max("date").alias("date"), F.max_by("value", "date").alias("baseline")
    )


def stage_row_counts(tables: Mapping[str, DataFrame], allowed: Sequence[str], column: str = "origin") -> DataFrame:
    """Per input table: all rows, rows kept by the exact allow-list and rows dropped.

    One scan and one global aggregate per table.
    """
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_raw"),
                F.count_if(F.col(column).isin(list(allowed))).alias("rows_kept"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows_raw",
                "rows_kept",
                (F.col("rows_raw") - F.col("rows_kept")).alias("rows_dropped"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def label_counts(df: DataFrame, column: str = "origin") -> DataFrame:
    """Rows per distinct stored label, NULL forming its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def approx_daily_median(
    df: DataFrame, keys: Sequence[str], metric: str = "sessions", accuracy: int = 1000
) -> DataFrame:
    """Per series and date, an approximate median from a mergeable quantile sketch.

    The returned value is an element of the group whose rank is within ``n / accuracy`` of
    the middle; memory per group is bounded by the accuracy, not by the group size.
    """
    return df.groupBy(*keys, "date").agg(
        F.percentile_approx(metric, 0.5, accuracy).cast("double").alias(f"{metric}_median")
    )


def approx_distinct_per_month(
    df: DataFrame, keys: Sequence[str], column: str = "property_id", lg_config_k: int = 14
) -> DataFrame:
    """Per series and month, an approximate distinct count from an HLL sketch.

    ``lg_config_k=14`` gives a relative standard error near 0.8%; small groups stay in the
    sketch's exact list mode. Sketches merge across partitions, so no group is held whole.
    """
    return df.groupBy(*keys, month_key("date").alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).alias(f"{column}_approx")
    )


def monthly_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series and month: summed metrics, distinct active dates and distinct properties.

    Rows are first summed per date and property, so the two distinct counts work on far fewer.
    """
    sums = [sum_or_zero(m).alias(m) for m in METRICS]
    daily = df.groupBy(*keys, "date", "property_id").agg(*sums)
    return daily.groupBy(*keys, month_key("date").alias("year_month")).agg(
        *sums,
        F.count_distinct("date").alias("active_dates"),
        F.count_distinct("property_id").alias("properties"),
    )
