"""Rollup jobs: per-date and per-month aggregates of the traffic tables, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.jobs import settings
from nowcast.operators import aggregates as agg
from nowcast.operators.filters import keep_known_labels, keep_labels, with_truncated_metrics
from nowcast.sources.tables import read_table

SERIES = ["origin"]


def labelled(spark: SparkSession, data_dir: str, table: str = "traffic_daily") -> DataFrame:
    """Rows with a non-NULL label and whole-number metrics: the input of per-label series."""
    return with_truncated_metrics(keep_known_labels(read_table(spark, data_dir, table)))


def network_rows(spark: SparkSession, data_dir: str, table: str = "traffic_daily") -> DataFrame:
    """Rows of the four network labels (exact text) with whole-number metrics."""
    return with_truncated_metrics(keep_labels(read_table(spark, data_dir, table), settings.NETWORK_ALLOW_LIST))


def monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total users and row count per label and month of the monthly table."""
    return agg.monthly_total(labelled(spark, data_dir, "traffic_monthly"), SERIES)


MONTHLY_TOTAL_SQL = """
SELECT origin, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
       CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users_total,
       COUNT(*) AS rows
FROM traffic_monthly WHERE origin IS NOT NULL
GROUP BY 1, 2
"""


def daily_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, sessions and pageviews per label and date."""
    return agg.daily_sums(labelled(spark, data_dir), SERIES)


DAILY_SUMS_SQL = """
SELECT origin, date,
       CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users,
       CAST(COALESCE(SUM(CAST(trunc(sessions) AS BIGINT)), 0) AS BIGINT) AS sessions,
       CAST(COALESCE(SUM(CAST(trunc(pageviews) AS BIGINT)), 0) AS BIGINT) AS pageviews
FROM traffic_daily WHERE origin IS NOT NULL
GROUP BY 1, 2
"""


def daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of sessions per label and date."""
    return agg.daily_median(labelled(spark, data_dir), SERIES)


DAILY_MEDIAN_SQL = """
SELECT origin, date, CAST(quantile_cont(CAST(trunc(sessions) AS BIGINT), 0.5) AS DOUBLE) AS sessions_median
FROM traffic_daily WHERE origin IS NOT NULL
GROUP BY 1, 2
"""


def daily_distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many network labels reported traffic on each date."""
    rows = keep_labels(read_table(spark, data_dir, "traffic_daily"), settings.NETWORK_ALLOW_LIST)
    return rows.groupBy("date").agg(F.count_distinct("origin").alias("origins"))


DAILY_DISTINCT_ORIGINS_SQL = """
SELECT date, COUNT(DISTINCT origin) AS origins
FROM traffic_daily WHERE origin IN ('RED Ondas', 'Radio Faro', 'Canal Brisa', 'Ondas')
GROUP BY 1
"""


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date over the network labels: sums, median sessions, distinct labels."""
    return agg.daily_rollup(network_rows(spark, data_dir), []).select(
        "date", "year_month", "users", "sessions", "sessions_median", "pageviews", "origins"
    )


DAILY_ROLLUP_SQL = """
SELECT date, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
       CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users,
       CAST(COALESCE(SUM(CAST(trunc(sessions) AS BIGINT)), 0) AS BIGINT) AS sessions,
       CAST(quantile_cont(CAST(trunc(sessions) AS BIGINT), 0.5) AS DOUBLE) AS sessions_median,
       CAST(COALESCE(SUM(CAST(trunc(pageviews) AS BIGINT)), 0) AS BIGINT) AS pageviews,
       COUNT(DISTINCT origin) AS origins
FROM traffic_daily WHERE origin IN ('RED Ondas', 'Radio Faro', 'Canal Brisa', 'Ondas')
GROUP BY 1, 2
"""


def latest_monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, its newest monthly date and the users on it: the baseline a prediction adds to."""
    return agg.latest_value(labelled(spark, data_dir, "traffic_monthly"), SERIES)


LATEST_MONTHLY_VALUE_SQL = """
WITH t AS (SELECT origin, date, CAST(trunc(users) AS BIGINT) AS users FROM traffic_monthly
           WHERE origin IS NOT NULL),
newest AS (SELECT origin, max(date) AS date FROM t GROUP BY 1)
SELECT n.origin, n.date, CAST(SUM(t.users) AS BIGINT) AS baseline
FROM newest n JOIN t ON t.origin = n.origin AND t.date = n.date
GROUP BY 1, 2
"""


def approx_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of sessions per label and date, from a bounded-size sketch."""
    return agg.approx_daily_median(labelled(spark, data_dir), SERIES)


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct reporting properties per label and month."""
    return agg.approx_distinct_per_month(labelled(spark, data_dir), SERIES).withColumnRenamed(
        "property_id_approx", "properties"
    )


def origin_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report per stored label (NULL its own group): sums, active dates, properties."""
    rows = with_truncated_metrics(read_table(spark, data_dir, "traffic_daily"))
    return agg.monthly_report(rows, SERIES)


ORIGIN_MONTHLY_REPORT_SQL = """
SELECT origin, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
       CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users,
       CAST(COALESCE(SUM(CAST(trunc(sessions) AS BIGINT)), 0) AS BIGINT) AS sessions,
       CAST(COALESCE(SUM(CAST(trunc(pageviews) AS BIGINT)), 0) AS BIGINT) AS pageviews,
       COUNT(DISTINCT date) AS active_dates,
       COUNT(DISTINCT property_id) AS properties
FROM traffic_daily
GROUP BY 1, 2
"""
