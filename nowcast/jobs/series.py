"""Per-label series jobs: each label's daily rollup as an independent series, its window
features, month lags, labels and month-to-date comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.functions.metrics import damped_ratio, safe_div
from nowcast.jobs import settings
from nowcast.jobs.rollups import labelled
from nowcast.operators import aggregates as agg
from nowcast.operators import joins, windows
from nowcast.plans import scoring
from nowcast.plans.features import trend_columns
from nowcast.sources.tables import read_table

SERIES = ["origin"]


def series(spark: SparkSession, data_dir: str, table: str = "traffic_daily") -> DataFrame:
    """One row per label and date: month key, summed metrics, median sessions, label count.

    Unused aggregates are pruned by the optimizer when a job selects fewer columns.
    """
    return agg.daily_rollup(labelled(spark, data_dir, table), SERIES)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.monthly_total(labelled(spark, data_dir, "traffic_monthly"), SERIES)


SERIES_SQL = """
WITH s AS (
  SELECT origin, date, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users,
         CAST(COALESCE(SUM(CAST(trunc(sessions) AS BIGINT)), 0) AS BIGINT) AS sessions,
         CAST(quantile_cont(CAST(trunc(sessions) AS BIGINT), 0.5) AS DOUBLE) AS sessions_median,
         CAST(COALESCE(SUM(CAST(trunc(pageviews) AS BIGINT)), 0) AS BIGINT) AS pageviews
  FROM traffic_daily WHERE origin IS NOT NULL GROUP BY 1, 2, 3)
"""

MONTHLY_TOTALS_SQL = """
mt AS (
  SELECT origin, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users_total
  FROM traffic_monthly WHERE origin IS NOT NULL GROUP BY 1, 2)
"""

# --- window features -----------------------------------------------------------------------


def month_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running users and sessions of each label within its month."""
    w = windows.month_window(SERIES)
    return series(spark, data_dir).select(
        "origin",
        "date",
        windows.running_sum("users", w).alias("cum_sum_users"),
        windows.running_sum("sessions", w).alias("cum_sum_sessions"),
    )


MONTH_RUNNING_SUM_SQL = SERIES_SQL + """
SELECT origin, date,
       CAST(SUM(users) OVER w AS BIGINT) AS cum_sum_users,
       CAST(SUM(sessions) OVER w AS BIGINT) AS cum_sum_sessions
FROM s
WINDOW w AS (PARTITION BY origin, year_month ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def lag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users minus users 1, 3 and 7 rows earlier within the month."""
    w = windows.month_window(SERIES)
    return series(spark, data_dir).select(
        "origin", "date", *[windows.lag_diff("users", n, w).alias(f"users_diff_{n}d") for n in (1, 3, 7)]
    )


LAG_DIFF_SQL = SERIES_SQL + """
SELECT origin, date,
       users - lag(users, 1) OVER w AS users_diff_1d,
       users - lag(users, 3) OVER w AS users_diff_3d,
       users - lag(users, 7) OVER w AS users_diff_7d
FROM s
WINDOW w AS (PARTITION BY origin, year_month ORDER BY date)
"""


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of users over the last 3 and 7 rows of the month."""
    w = windows.month_window(SERIES)
    return series(spark, data_dir).select(
        "origin", "date", *[windows.rolling_median("users", n, w).alias(f"users_median_window_{n}d") for n in (3, 7)]
    )


ROLLING_MEDIAN_SQL = SERIES_SQL + """
SELECT origin, date,
       CASE WHEN count(users) OVER w3 = 3 THEN CAST(quantile_cont(users, 0.5) OVER w3 AS DOUBLE) END
         AS users_median_window_3d,
       CASE WHEN count(users) OVER w7 = 7 THEN CAST(quantile_cont(users, 0.5) OVER w7 AS DOUBLE) END
         AS users_median_window_7d
FROM s
WINDOW w3 AS (PARTITION BY origin, year_month ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY origin, year_month ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def rolling_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of variation of users over the last up to 3 and 7 rows of the month."""
    w = windows.month_window(SERIES)
    return series(spark, data_dir).select(
        "origin", "date", *[windows.rolling_cv("users", n, w).alias(f"users_cv_window_{n}d") for n in (3, 7)]
    )


ROLLING_CV_SQL = SERIES_SQL + """
SELECT origin, date,
       stddev_samp(users) OVER w3 / NULLIF(avg(users) OVER w3, 0) AS users_cv_window_3d,
       stddev_samp(users) OVER w7 / NULLIF(avg(users) OVER w7, 0) AS users_cv_window_7d
FROM s
WINDOW w3 AS (PARTITION BY origin, year_month ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY origin, year_month ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def rolling_cv_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older variants' coefficient of variation: full 3- and 7-row frames only."""
    w = windows.month_window(SERIES)
    return series(spark, data_dir).select(
        "origin",
        "date",
        *[windows.rolling_cv("users", n, w, min_rows=n).alias(f"users_cv_window{n}d") for n in (3, 7)],
    )


ROLLING_CV_FULL_SQL = SERIES_SQL + """
SELECT origin, date,
       CASE WHEN count(users) OVER w3 = 3 THEN stddev_samp(users) OVER w3 / NULLIF(avg(users) OVER w3, 0) END
         AS users_cv_window3d,
       CASE WHEN count(users) OVER w7 = 7 THEN stddev_samp(users) OVER w7 / NULLIF(avg(users) OVER w7, 0) END
         AS users_cv_window7d
FROM s
WINDOW w3 AS (PARTITION BY origin, year_month ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY origin, year_month ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 rolling columns for users, sessions, median sessions and pageviews."""
    return series(spark, data_dir).select("origin", "date", *windows.rolling_columns(SERIES))


def _rolling_features_sql() -> str:
    cols = []
    for m in ("users", "sessions", "sessions_median", "pageviews"):
        for n in (7, 3, 1):
            cols.append(f"{m} - lag({m}, {n}) OVER w AS {m}_diff_{n}d")
        for n in (7, 3):
            cols.append(
                f"CASE WHEN count({m}) OVER w{n} = {n} THEN CAST(quantile_cont({m}, 0.5) OVER w{n} AS DOUBLE) END"
                f" AS {m}_median_window_{n}d"
            )
            cols.append(f"stddev_samp({m}) OVER w{n} / NULLIF(avg({m}) OVER w{n}, 0) AS {m}_cv_window_{n}d")
    return (
        SERIES_SQL
        + "SELECT origin, date,\n       "
        + ",\n       ".join(cols)
        + """
FROM s
WINDOW w AS (PARTITION BY origin, year_month ORDER BY date),
       w3 AS (PARTITION BY origin, year_month ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY origin, year_month ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
    )


ROLLING_FEATURES_SQL = _rolling_features_sql()

# --- month lags, labels and baselines ------------------------------------------------------


def target_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total users per label and the change from the previous month present."""
    return windows.target_diff(monthly_totals(spark, data_dir), SERIES)


TARGET_DIFF_SQL = "WITH " + MONTHLY_TOTALS_SQL + """
SELECT origin, year_month, users_total AS y,
       users_total - lag(users_total) OVER (PARTITION BY origin ORDER BY year_month) AS y_diff
FROM mt
"""


def first_n_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven earliest dates present of each label's month, ranked."""
    return windows.first_n_per_month(
        series(spark, data_dir).select("origin", "date", "year_month"), SERIES, settings.FIRST_DAYS
    )


FIRST_N_PER_MONTH_SQL = """
SELECT origin, date, year_month, rank_in_month FROM (
  SELECT origin, date, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(row_number() OVER (PARTITION BY origin, year(date), month(date) ORDER BY date) AS INTEGER)
           AS rank_in_month
  FROM (SELECT DISTINCT origin, date FROM traffic_daily WHERE origin IS NOT NULL))
WHERE rank_in_month <= 7
"""


def _daily_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return series(spark, data_dir).select("origin", "date", "year_month")


def month_lag_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's daily rows with the monthly totals of 1, 2 and 3 calendar months earlier."""
    lagged = joins.month_lags(_daily_dates(spark, data_dir), monthly_totals(spark, data_dir), SERIES)
    return lagged.select("origin", "date", "year_month", "users_d1", "users_d2", "users_d3")


MONTH_LAG_JOIN_SQL = "WITH " + MONTHLY_TOTALS_SQL + """,
d AS (SELECT DISTINCT origin, date, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month
      FROM traffic_daily WHERE origin IS NOT NULL)
SELECT d.origin, d.date, d.year_month,
       m1.users_total AS users_d1, m2.users_total AS users_d2, m3.users_total AS users_d3
FROM d
LEFT JOIN mt m1 ON m1.origin = d.origin
  AND m1.year_month = CAST(strftime(date_trunc('month', d.date) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
LEFT JOIN mt m2 ON m2.origin = d.origin
  AND m2.year_month = CAST(strftime(date_trunc('month', d.date) - INTERVAL 2 MONTH, '%Y%m') AS INTEGER)
LEFT JOIN mt m3 ON m3.origin = d.origin
  AND m3.year_month = CAST(strftime(date_trunc('month', d.date) - INTERVAL 3 MONTH, '%Y%m') AS INTEGER)
"""


def month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and month: differences and ratios between the three previous months' totals."""
    months = month_lag_join(spark, data_dir).select(
        "origin", "year_month", "users_d1", "users_d2", "users_d3"
    ).distinct()
    return months.select("origin", "year_month", *trend_columns())


MONTH_TREND_SQL = "WITH " + MONTHLY_TOTALS_SQL + """,
d AS (SELECT DISTINCT origin, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
             date_trunc('month', date) AS m
      FROM traffic_daily WHERE origin IS NOT NULL),
l AS (
  SELECT d.origin, d.year_month,
         m1.users_total AS d1, m2.users_total AS d2, m3.users_total AS d3
  FROM d
  LEFT JOIN mt m1 ON m1.origin = d.origin
    AND m1.year_month = CAST(strftime(d.m - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
  LEFT JOIN mt m2 ON m2.origin = d.origin
    AND m2.year_month = CAST(strftime(d.m - INTERVAL 2 MONTH, '%Y%m') AS INTEGER)
  LEFT JOIN mt m3 ON m3.origin = d.origin
    AND m3.year_month = CAST(strftime(d.m - INTERVAL 3 MONTH, '%Y%m') AS INTEGER))
SELECT origin, year_month, d1 - d2 AS delta_d1_d2, d2 - d3 AS delta_d2_d3,
       CAST(d1 AS DOUBLE) / NULLIF(d2, 0) AS r_delta_d1_d2,
       CAST(d2 AS DOUBLE) / NULLIF(d3, 0) AS r_delta_d2_d3
FROM l
"""


def target_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's daily rows with their month's total users and its change."""
    targets = windows.target_diff(monthly_totals(spark, data_dir), SERIES)
    joined = joins.attach_target(_daily_dates(spark, data_dir), targets, SERIES)
    return joined.select("origin", "date", "year_month", "y", "y_diff")


TARGET_JOIN_SQL = "WITH " + MONTHLY_TOTALS_SQL + """,
t AS (SELECT origin, year_month, users_total AS y,
             users_total - lag(users_total) OVER (PARTITION BY origin ORDER BY year_month) AS y_diff
      FROM mt),
d AS (SELECT DISTINCT origin, date, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month
      FROM traffic_daily WHERE origin IS NOT NULL)
SELECT d.origin, d.date, d.year_month, t.y, t.y_diff
FROM d LEFT JOIN t ON t.origin = d.origin AND t.year_month = d.year_month
"""


def attach_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's daily rows with its baseline (users on its newest monthly date)."""
    baselines = agg.latest_value(labelled(spark, data_dir, "traffic_monthly"), SERIES)
    daily = series(spark, data_dir).select("origin", "date")
    return joins.attach_baseline(daily, baselines, SERIES)


ATTACH_BASELINE_SQL = """
WITH t AS (SELECT origin, date, CAST(trunc(users) AS BIGINT) AS users FROM traffic_monthly
           WHERE origin IS NOT NULL),
newest AS (SELECT origin, max(date) AS date FROM t GROUP BY 1),
b AS (SELECT n.origin, CAST(SUM(t.users) AS BIGINT) AS baseline
      FROM newest n JOIN t ON t.origin = n.origin AND t.date = n.date GROUP BY 1),
d AS (SELECT DISTINCT origin, date FROM traffic_daily WHERE origin IS NOT NULL)
SELECT d.origin, d.date, b.baseline FROM d LEFT JOIN b ON b.origin = d.origin
"""


def first_n_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and month, the truncated mean users of the month's first seven dates present."""
    daily = series(spark, data_dir).select("origin", "year_month", "date", "users")
    return scoring.first_n_mean(daily, SERIES, "users", settings.FIRST_DAYS)


FIRST_N_MEAN_SQL = SERIES_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY origin, year_month ORDER BY date) AS rn FROM s)
SELECT origin, year_month, CAST(trunc(avg(users)) AS BIGINT) AS first_n_mean, CAST(count(*) AS INTEGER) AS n_dates
FROM r WHERE rn <= 7 GROUP BY 1, 2
"""


def latest_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the daily rows of its newest month present."""
    daily = series(spark, data_dir).select("origin", "year_month", "date", "users")
    return scoring.latest_period_rows(daily, SERIES).select("origin", "date", "users")


LATEST_PERIOD_ROWS_SQL = SERIES_SQL + """
SELECT origin, date, users FROM s
WHERE year_month = (SELECT max(year_month) FROM s s2 WHERE s2.origin = s.origin)
"""

# --- month-to-date comparisons -------------------------------------------------------------


def _partial_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = series(spark, data_dir)
    partial = series(spark, data_dir, "traffic_mtd")
    return joins.attach_partial(daily, partial, SERIES)


def daily_partial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's daily sums with the month-to-date sums of the same date."""
    return _partial_joined(spark, data_dir).select(
        "origin", "date", "users", "sessions", "pageviews", "users_partial", "sessions_partial", "pageviews_partial"
    )


PARTIAL_JOIN_SQL = SERIES_SQL + """,
p AS (
  SELECT origin, date,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users,
         CAST(COALESCE(SUM(CAST(trunc(sessions) AS BIGINT)), 0) AS BIGINT) AS sessions,
         CAST(quantile_cont(CAST(trunc(sessions) AS BIGINT), 0.5) AS DOUBLE) AS sessions_median,
         CAST(COALESCE(SUM(CAST(trunc(pageviews) AS BIGINT)), 0) AS BIGINT) AS pageviews
  FROM traffic_mtd WHERE origin IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT s.*, p.users AS users_partial, p.sessions AS sessions_partial,
         p.sessions_median AS sessions_median_partial, p.pageviews AS pageviews_partial
  FROM s LEFT JOIN p ON p.origin = s.origin AND p.date = s.date)
"""

DAILY_PARTIAL_JOIN_SQL = PARTIAL_JOIN_SQL + """
SELECT origin, date, users, sessions, pageviews, users_partial, sessions_partial, pageviews_partial FROM j
"""


def daily_vs_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily values against the month-to-date values of the same date: differences and damped ratios."""
    cols = []
    for c in ("users", "sessions", "pageviews", "sessions_median"):
        cols.append((F.col(c) - F.col(f"{c}_partial")).alias(f"{c}_daily_vs_partial"))
        cols.append(damped_ratio(c, f"{c}_partial").alias(f"{c}_daily_vs_partial_div"))
    return _partial_joined(spark, data_dir).select("origin", "date", *cols)


DAILY_VS_PARTIAL_SQL = PARTIAL_JOIN_SQL + """
SELECT origin, date,
       users - users_partial AS users_daily_vs_partial,
       CAST(users - users_partial AS DOUBLE) / NULLIF(users_partial + 1, 0) AS users_daily_vs_partial_div,
       sessions - sessions_partial AS sessions_daily_vs_partial,
       CAST(sessions - sessions_partial AS DOUBLE) / NULLIF(sessions_partial + 1, 0)
         AS sessions_daily_vs_partial_div,
       pageviews - pageviews_partial AS pageviews_daily_vs_partial,
       CAST(pageviews - pageviews_partial AS DOUBLE) / NULLIF(pageviews_partial + 1, 0)
         AS pageviews_daily_vs_partial_div,
       sessions_median - sessions_median_partial AS sessions_median_daily_vs_partial,
       (sessions_median - sessions_median_partial) / NULLIF(sessions_median_partial + 1, 0)
         AS sessions_median_daily_vs_partial_div
FROM j
"""


def _last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = _partial_joined(spark, data_dir).select("origin", "date", "year_month", "users_partial")
    return joins.same_day_last_month(joined, SERIES, "users_partial")


def same_day_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily row with the month-to-date users of the same day one month earlier."""
    return _last_month(spark, data_dir).select("origin", "date", "prev_date", "users_partial", "users_partial_prev")


SAME_DAY_LAST_MONTH_SQL = PARTIAL_JOIN_SQL + """
SELECT a.origin, a.date, CAST(a.date - INTERVAL 1 MONTH AS DATE) AS prev_date,
       a.users_partial, b.users_partial AS users_partial_prev
FROM j a LEFT JOIN j b ON b.origin = a.origin AND b.date = CAST(a.date - INTERVAL 1 MONTH AS DATE)
"""


def last_month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's month-to-date users against the same day last month and last month's total."""
    lags = joins.month_lags(_last_month(spark, data_dir), monthly_totals(spark, data_dir), SERIES)
    change = F.col("users_partial_prev") - F.col("users_partial")
    return lags.select(
        "origin",
        "date",
        change.alias("partial_today_vs_lastmonth"),
        safe_div(F.col("users_partial"), change).alias("partial_today_vs_lastmonth_ratio"),
        safe_div("users_partial", "users_d1").alias("total_m0_vs_partial"),
    )


LAST_MONTH_COMPARISON_SQL = PARTIAL_JOIN_SQL + ",\n" + MONTHLY_TOTALS_SQL + """
SELECT a.origin, a.date,
       b.users_partial - a.users_partial AS partial_today_vs_lastmonth,
       CAST(a.users_partial AS DOUBLE) / NULLIF(b.users_partial - a.users_partial, 0)
         AS partial_today_vs_lastmonth_ratio,
       CAST(a.users_partial AS DOUBLE) / NULLIF(m1.users_total, 0) AS total_m0_vs_partial
FROM j a
LEFT JOIN j b ON b.origin = a.origin AND b.date = CAST(a.date - INTERVAL 1 MONTH AS DATE)
LEFT JOIN mt m1 ON m1.origin = a.origin
  AND m1.year_month = CAST(strftime(date_trunc('month', a.date) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
"""


def validate_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys (date, property, device) repeated in the daily or month-to-date table.

    A non-empty result means a one-to-one join of the raw rows must not run;
    :func:`nowcast.operators.joins.assert_one_to_one` raises in that case.
    """
    key = ["date", "property_id", "device"]
    parts = [
        joins.repeated_keys(read_table(spark, data_dir, table), key).select(F.lit(side).alias("side"), *key, "rows")
        for side, table in (("daily", "traffic_daily"), ("month_to_date", "traffic_mtd"))
    ]
    return parts[0].unionByName(parts[1])


VALIDATE_ONE_TO_ONE_SQL = """
SELECT 'daily' AS side, date, property_id, device, COUNT(*) AS rows
FROM traffic_daily GROUP BY 2, 3, 4 HAVING COUNT(*) > 1
UNION ALL
SELECT 'month_to_date', date, property_id, device, COUNT(*)
FROM traffic_mtd GROUP BY 2, 3, 4 HAVING COUNT(*) > 1
"""

