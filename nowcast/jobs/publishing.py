"""Publishing jobs: the column contract of the result tables and the scored outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.functions.metrics import METRICS, nan_to_null
from nowcast.functions.text import strip_quotes
from nowcast.jobs import settings
from nowcast.plans import features as plan
from nowcast.plans import publish
from nowcast.plans.scoring import add_baseline, first_n_mean, load_linear_model, score
from nowcast.sources import sinks
from nowcast.sources.tables import published_table, read_table, result_schema


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position-by-position comparison of the day result's columns with every catalogued table.

    A write goes ahead only to a table whose ``table_ok`` is true;
    :func:`nowcast.sources.sinks.check_columns` raises otherwise.
    """
    catalog = read_table(spark, data_dir, "column_catalog")
    _, value_column = published_table(catalog, "day")
    return sinks.column_report(catalog, result_schema("day", value_column).fieldNames())


SCHEMA_CONTRACT_SQL = """
WITH day_result AS (
  SELECT table_name FROM column_catalog GROUP BY 1
  HAVING count(*) = 3 AND bool_or(ordinal_position = 1 AND column_name = 'ukey' AND data_type = 'varchar')
     AND bool_or(ordinal_position = 3 AND column_name = 'created_at')),
cand AS (
  SELECT ordinal_position AS position, column_name AS actual FROM column_catalog JOIN day_result USING (table_name)),
n AS (SELECT table_name, greatest(max(ordinal_position), 3) AS n FROM column_catalog GROUP BY 1),
p AS (SELECT table_name, CAST(unnest(range(1, n + 1)) AS INTEGER) AS position FROM n)
SELECT p.table_name, p.position, c.column_name AS expected, cand.actual,
       COALESCE(c.column_name = cand.actual, false) AS matches,
       bool_and(COALESCE(c.column_name = cand.actual, false)) OVER (PARTITION BY p.table_name) AS table_ok
FROM p
LEFT JOIN column_catalog c ON c.table_name = p.table_name AND c.ordinal_position = p.position
LEFT JOIN cand ON cand.position = p.position
"""


def predict_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfilled monthly results over the whole history of the published network.

    Each day is scored with the live model and added to the previous calendar month's total
    (the baseline a run on that day would have used); a month's result is the truncated mean
    of its first seven scored days.
    """
    model = load_linear_model(read_table(spark, data_dir, "model_terms"), settings.LIVE_MODEL)
    daily = read_table(spark, data_dir, "traffic_daily")
    mtd = read_table(spark, data_dir, "traffic_mtd")
    monthly = read_table(spark, data_dir, "traffic_monthly")
    wanted = sorted({*model.features, "users_d1"})
    feats = plan.feature_table(daily, mtd, monthly, keys=[], allowed=settings.LIVE_ALLOW_LIST, columns=wanted)
    scored = score(feats, model).withColumn("baseline", F.col("users_d1"))
    scored = add_baseline(scored, output="value")
    return first_n_mean(scored, [], "value", settings.FIRST_DAYS).select(
        "year_month", F.col("first_n_mean").alias("month_total"), "n_dates"
    )


PREDICT_OUTPUTS_SQL = """
WITH s AS (
  SELECT date, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users
  FROM traffic_daily WHERE origin = 'RED Ondas' GROUP BY 1, 2),
p AS (
  SELECT date, CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users
  FROM traffic_mtd WHERE origin = 'RED Ondas' GROUP BY 1),
mt AS (
  SELECT CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users_total
  FROM traffic_monthly WHERE origin = 'RED Ondas' GROUP BY 1),
f AS (
  SELECT s.date, s.year_month, p.users AS users_partial, mt.users_total AS users_d1,
         SUM(s.users) OVER (PARTITION BY s.year_month ORDER BY s.date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_sum_users,
         round(day(s.date) / day(last_day(s.date + INTERVAL 1 DAY)), 2) AS frac_of_month,
         stddev_samp(s.users) OVER w7 / NULLIF(avg(s.users) OVER w7, 0) AS users_cv_window_7d,
         row_number() OVER (PARTITION BY s.year_month ORDER BY s.date) AS rank_in_month
  FROM s
  LEFT JOIN p ON p.date = s.date
  LEFT JOIN mt ON mt.year_month = CAST(strftime(date_trunc('month', s.date) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
  WINDOW w7 AS (PARTITION BY s.year_month ORDER BY s.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
m AS (
  SELECT feature, weight FROM model_terms WHERE model_name = 'delta_live' AND feature IS NOT NULL),
scored AS (
  SELECT f.date, f.year_month, f.rank_in_month,
         f.users_d1 + (SELECT SUM(weight) FROM model_terms WHERE model_name = 'delta_live' AND feature IS NULL)
           + COALESCE((SELECT SUM(weight) FROM m WHERE feature = 'users_partial'), 0) * COALESCE(f.users_partial, 0)
           + COALESCE((SELECT SUM(weight) FROM m WHERE feature = 'users_d1'), 0) * COALESCE(f.users_d1, 0)
           + COALESCE((SELECT SUM(weight) FROM m WHERE feature = 'cum_sum_users'), 0) * COALESCE(f.cum_sum_users, 0)
           + COALESCE((SELECT SUM(weight) FROM m WHERE feature = 'frac_of_month'), 0) * COALESCE(f.frac_of_month, 0)
           + COALESCE((SELECT SUM(weight) FROM m WHERE feature = 'users_cv_window_7d'), 0)
             * COALESCE(f.users_cv_window_7d, 0) AS value
  FROM f)
SELECT year_month, CAST(trunc(avg(value)) AS BIGINT) AS month_total, CAST(count(*) AS INTEGER) AS n_dates
FROM scored WHERE rank_in_month <= 7 GROUP BY 1
"""


def live_results(spark: SparkSession, data_dir: str, value_column: str, model=None) -> tuple[DataFrame, DataFrame]:
    """Month and day result rows of the live run as of the configured day.

    ``model`` is by default the live linear model; a loaded Python or Spark ML model works too.
    """
    model = model or load_linear_model(read_table(spark, data_dir, "model_terms"), settings.LIVE_MODEL)
    return publish.run(
        read_table(spark, data_dir, "traffic_daily"),
        read_table(spark, data_dir, "traffic_mtd"),
        read_table(spark, data_dir, "traffic_monthly"),
        model,
        as_of=settings.AS_OF,
        run_ts=settings.RUN_TS,
        source_name=settings.SOURCE_ORIGIN_NAME,
        allowed=settings.LIVE_ALLOW_LIST,
        value_column=value_column,
        offset_days=settings.RUN_OFFSET_DAYS,
        history_start=settings.HISTORY_START,
        first_days=settings.FIRST_DAYS,
    )


def publish_to(spark: SparkSession, data_dir: str, month_path: str, day_path: str, model=None) -> None:
    """Run the live job and upsert its results into the keyed tables at the given paths.

    The catalog names the target tables and their value column.
    """
    catalog = read_table(spark, data_dir, "column_catalog")
    (month_table, value_column), (day_table, _) = published_table(catalog, "month"), published_table(catalog, "day")
    month_rows, day_rows = live_results(spark, data_dir, value_column, model)
    publish.publish(spark, month_rows, day_rows, catalog, month_table, day_table, month_path, day_path)


def publish_month(spark: SparkSession, data_dir: str, catalog: DataFrame, table: str, path: str, value_column: str) -> DataFrame:
    """Upsert the live run's month figure into the month table at ``path``; returns the table."""
    month_rows, _ = live_results(spark, data_dir, value_column)
    sinks.check_columns(month_rows, catalog, table)
    sinks.upsert(spark, month_rows, path, "ukey", publish.month_period())
    return sinks.read_keyed(spark, path, result_schema("month", value_column))


def append_load(load: DataFrame, catalog: DataFrame, table: str, path: str) -> None:
    """Append new traffic rows to their archive, if their columns are those catalogued for it.

    Apostrophes are deleted from labels and devices, and NaN metrics become NULL.
    """
    cleaned = load.withColumns({c: strip_quotes(c) for c in ("origin", "device")} | {m: nan_to_null(m) for m in METRICS})
    sinks.append(cleaned, path, catalog, table)
