"""Audit jobs over the raw exports: repeats and restatements, late loads, label variants and
month-to-date counts that fall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nowcast.jobs import settings
from nowcast.operators import audits
from nowcast.sources.tables import TRAFFIC_TABLES, read_table


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traffic table: rows, distinct rows, extra copies and restated natural keys."""
    return audits.duplicate_rows({name: read_table(spark, data_dir, name) for name in TRAFFIC_TABLES})


def _duplicate_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
       (SELECT COUNT(*) FROM {table}) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS extra_copies,
       (SELECT COUNT(*) FROM (SELECT date, property_id, device FROM (SELECT DISTINCT * FROM {table})
                              GROUP BY ALL HAVING COUNT(*) >= 2)) AS restated_keys"""


DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL".join(_duplicate_sql(t) for t in TRAFFIC_TABLES) + "\n"


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: daily rows, rows loaded after the month rolled over, and their share."""
    return audits.late_rows(read_table(spark, data_dir, "traffic_daily"))


LATE_ROW_REPORT_SQL = """
SELECT CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE loaded_at >= CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP))
         AS late_rows,
       COUNT(*) FILTER (WHERE loaded_at >= CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP))
         / COUNT(*) AS late_share
FROM traffic_daily GROUP BY 1
"""


def origin_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels that spell a network name otherwise (case, blanks, Unicode form)."""
    return audits.label_variants(read_table(spark, data_dir, "traffic_daily"), settings.NETWORK_ALLOW_LIST)


ORIGIN_LABEL_VARIANTS_SQL = r"""
WITH c AS (SELECT origin, COUNT(*) AS rows FROM traffic_daily WHERE origin IS NOT NULL GROUP BY 1),
a AS (SELECT unnest(['RED Ondas', 'Radio Faro', 'Canal Brisa', 'Ondas']) AS allowed)
SELECT a.allowed, c.origin AS label, c.rows
FROM c JOIN a
  ON lower(regexp_replace(nfc_normalize(c.origin), '^\s+|\s+$', '', 'g')) = lower(nfc_normalize(a.allowed))
WHERE c.origin <> a.allowed
"""


def mtd_monotonic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date user counts that fall from one present day to the next within a month."""
    return audits.falling_month_to_date(read_table(spark, data_dir, "traffic_mtd"))


MTD_MONOTONIC_CHECK_SQL = """
WITH v AS (
  SELECT property_id, device, date, arg_max(users, (loaded_at, users)) AS users
  FROM traffic_mtd WHERE users IS NOT NULL AND NOT isnan(users)
  GROUP BY property_id, device, date),
l AS (
  SELECT *, lag(date) OVER w AS prev_date, lag(users) OVER w AS prev_users
  FROM v
  WINDOW w AS (PARTITION BY property_id, device, year(date), month(date) ORDER BY date))
SELECT property_id, device, date, users, prev_date, prev_users FROM l WHERE users < prev_users
"""


def origin_series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored label and month of the daily table: coverage, gaps, restatements and late
    loads, to judge which labels make reliable series to model."""
    return audits.series_health(read_table(spark, data_dir, "traffic_daily"))


ORIGIN_SERIES_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM traffic_daily WHERE origin IS NOT NULL),
c AS (SELECT *, COUNT(*) AS copies FROM traffic_daily WHERE origin IS NOT NULL GROUP BY ALL),
k AS (SELECT origin, date, property_id, device, COUNT(*) AS versions FROM d GROUP BY ALL),
m AS (
  SELECT origin, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(SUM(copies) AS BIGINT) AS rows, COUNT(DISTINCT date) AS dates_present,
         min(date) AS first_date, max(date) AS last_date,
         CAST(SUM(copies) FILTER (WHERE loaded_at >= CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP))
              AS BIGINT) AS late_rows
  FROM c GROUP BY 1, 2),
r AS (
  SELECT origin, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         COUNT(*) FILTER (WHERE versions >= 2) AS restated_keys
  FROM k GROUP BY 1, 2)
SELECT m.origin, m.year_month, m.rows, m.dates_present, m.first_date, m.last_date,
       CAST(datediff('day', m.first_date, m.last_date) + 1 - m.dates_present AS BIGINT) AS gap_days,
       r.restated_keys, COALESCE(m.late_rows, 0) AS late_rows,
       COALESCE(m.late_rows, 0) / m.rows AS late_share
FROM m JOIN r ON r.origin = m.origin AND r.year_month = m.year_month
"""
