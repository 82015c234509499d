"""Jobs that select, clean and key raw rows: source filters, label rules, casts, text and map
helpers, calendar fields and publishing keys.

Each job reads the tables of ``data_dir`` with declared schemas; the constant beside it is the
same result written as SQL over tables registered under their names, used to test the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.functions.calendar import (
    audit_stamp,
    day_key,
    days_to_month_end,
    frac_of_month,
    month_key,
    month_of_year,
    weekday,
)
from nowcast.functions.text import (
    OTHER_BUCKET,
    bucket_label,
    map_lookup_default,
    parse_json_map,
    sanitize_label,
    strip_quotes,
)
from nowcast.jobs import settings
from nowcast.operators.aggregates import label_counts, stage_row_counts
from nowcast.operators.filters import (
    cast_metrics_strict,
    clean_sink_values,
    in_date_range,
    keep_bucket,
    keep_label_ignoring_case,
    keep_labels,
    loaded_by,
    run_window,
)
from nowcast.sources.tables import TRAFFIC_TABLES, read_table

# --- source-side filters -------------------------------------------------------------------


def origin_filter_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of one network as the source query selects them: label equal to the name ignoring
    letter case and trailing blanks."""
    return keep_label_ignoring_case(read_table(spark, data_dir, "traffic_daily"), settings.SOURCE_ORIGIN_NAME)


ORIGIN_FILTER_CI_SQL = """
SELECT * FROM traffic_daily
WHERE lower(rtrim(origin)) = lower(rtrim('red ondas'))
"""


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date rows inside the live run's inclusive date range."""
    start, end = run_window(settings.AS_OF, settings.RUN_OFFSET_DAYS, settings.HISTORY_START).month_to_date
    return in_date_range(read_table(spark, data_dir, "traffic_mtd"), start, end)


DATE_RANGE_FILTER_SQL = """
SELECT * FROM traffic_mtd
WHERE date BETWEEN DATE '2024-06-21' AND DATE '2024-09-20'
"""


def as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table as it stood at a past load time, to repeat an old run on its data."""
    return loaded_by(read_table(spark, data_dir, "traffic_daily"), settings.SNAPSHOT_AT)


AS_OF_SNAPSHOT_SQL = """
SELECT * FROM traffic_daily
WHERE loaded_at <= TIMESTAMP '2024-06-01 06:00:00'
"""


def cast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows with metrics as whole numbers; a missing metric fails the job."""
    return cast_metrics_strict(read_table(spark, data_dir, "traffic_monthly"))


CAST_METRICS_SQL = """
SELECT date, origin, property_id, device,
       CAST(trunc(users) AS BIGINT) AS users,
       CAST(trunc(sessions) AS BIGINT) AS sessions,
       CAST(trunc(pageviews) AS BIGINT) AS pageviews,
       loaded_at
FROM traffic_monthly
"""


def extract_run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows one live run reads from the three traffic tables, metrics as whole numbers.

    Each table gets the source-side label filter and its own date range; filters are applied
    before the strict cast, so only the rows a run reads can fail it.
    """
    window = run_window(settings.AS_OF, settings.RUN_OFFSET_DAYS, settings.HISTORY_START)
    parts = []
    for source, table, (start, end) in (
        ("daily", "traffic_daily", window.daily),
        ("month_to_date", "traffic_mtd", window.month_to_date),
        ("monthly", "traffic_monthly", window.monthly),
    ):
        rows = in_date_range(read_table(spark, data_dir, table), start, end)
        rows = keep_label_ignoring_case(rows, settings.SOURCE_ORIGIN_NAME)
        parts.append(
            cast_metrics_strict(rows).select(
                F.lit(source).alias("source"),
                "date", "origin", "property_id", "device", "users", "sessions", "pageviews",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


EXTRACT_RUN_INPUTS_SQL = """
SELECT 'daily' AS source, date, origin, property_id, device,
       CAST(trunc(users) AS BIGINT) AS users, CAST(trunc(sessions) AS BIGINT) AS sessions,
       CAST(trunc(pageviews) AS BIGINT) AS pageviews
FROM traffic_daily
WHERE lower(rtrim(origin)) = 'red ondas' AND date BETWEEN DATE '2024-09-01' AND DATE '2024-09-20'
UNION ALL
SELECT 'month_to_date', date, origin, property_id, device,
       CAST(trunc(users) AS BIGINT), CAST(trunc(sessions) AS BIGINT), CAST(trunc(pageviews) AS BIGINT)
FROM traffic_mtd
WHERE lower(rtrim(origin)) = 'red ondas' AND date BETWEEN DATE '2024-06-21' AND DATE '2024-09-20'
UNION ALL
SELECT 'monthly', date, origin, property_id, device,
       CAST(trunc(users) AS BIGINT), CAST(trunc(sessions) AS BIGINT), CAST(trunc(pageviews) AS BIGINT)
FROM traffic_monthly
WHERE lower(rtrim(origin)) = 'red ondas' AND date BETWEEN DATE '2021-01-01' AND DATE '2024-09-20'
"""

# --- label rules ---------------------------------------------------------------------------


def normalize_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored label with its bucket under the network allow-list and its row count."""
    counts = label_counts(read_table(spark, data_dir, "traffic_daily"))
    return counts.select(
        "origin", bucket_label("origin", settings.NETWORK_ALLOW_LIST).alias("normalized"), "rows"
    )


NORMALIZE_ORIGIN_SQL = """
SELECT origin,
       CASE WHEN origin IN ('RED Ondas', 'Radio Faro', 'Canal Brisa', 'Ondas') THEN origin ELSE 'Otros' END
         AS normalized,
       COUNT(*) AS rows
FROM traffic_daily GROUP BY origin
"""


def drop_other_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows whose label is exactly on the live allow-list."""
    return keep_labels(read_table(spark, data_dir, "traffic_daily"), settings.LIVE_ALLOW_LIST)


DROP_OTHER_ORIGINS_SQL = """
SELECT * FROM traffic_daily WHERE origin IN ('RED Ondas')
"""


def origin_filter_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows of one network after bucketing labels with the network allow-list."""
    return keep_bucket(
        read_table(spark, data_dir, "traffic_monthly"),
        settings.OLDER_VARIANT_ORIGIN,
        settings.NETWORK_ALLOW_LIST,
        other=OTHER_BUCKET,
    )


ORIGIN_FILTER_EXACT_SQL = """
SELECT * FROM traffic_monthly WHERE origin = 'Radio Faro'
"""


def stage_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input's size before and after the live allow-list filter, as a table."""
    tables = {name: read_table(spark, data_dir, name) for name in TRAFFIC_TABLES}
    return stage_row_counts(tables, settings.LIVE_ALLOW_LIST)


STAGE_ROW_COUNTS_SQL = """
SELECT 'traffic_daily' AS table_name, COUNT(*) AS rows_raw,
       COUNT(*) FILTER (WHERE origin IN ('RED Ondas')) AS rows_kept,
       COUNT(*) - COUNT(*) FILTER (WHERE origin IN ('RED Ondas')) AS rows_dropped
FROM traffic_daily
UNION ALL
SELECT 'traffic_mtd', COUNT(*), COUNT(*) FILTER (WHERE origin IN ('RED Ondas')),
       COUNT(*) - COUNT(*) FILTER (WHERE origin IN ('RED Ondas'))
FROM traffic_mtd
UNION ALL
SELECT 'traffic_monthly', COUNT(*), COUNT(*) FILTER (WHERE origin IN ('RED Ondas')),
       COUNT(*) - COUNT(*) FILTER (WHERE origin IN ('RED Ondas'))
FROM traffic_monthly
"""

# --- text and maps -------------------------------------------------------------------------


def _distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_daily").where(F.col("origin").isNotNull()).select("origin").distinct()


def strip_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct label with its apostrophes deleted, as written into SQL text."""
    return _distinct_labels(spark, data_dir).select("origin", strip_quotes("origin").alias("stripped"))


STRIP_QUOTES_SQL = """
SELECT DISTINCT origin, replace(origin, '''', '') AS stripped
FROM traffic_daily WHERE origin IS NOT NULL
"""


def sanitize_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct label reduced to the ASCII characters from '1' to 'z'."""
    return _distinct_labels(spark, data_dir).select("origin", sanitize_label("origin").alias("sanitized"))


SANITIZE_LABEL_SQL = """
SELECT DISTINCT origin, regexp_replace(origin, '[^1-z]+', '', 'g') AS sanitized
FROM traffic_daily WHERE origin IS NOT NULL
"""


def map_lookup_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, the integer stored under key 'k' of its JSON properties, -1 when absent."""
    events = read_table(spark, data_dir, "events")
    return events.select("event_id", map_lookup_default(parse_json_map("props"), "k", -1).alias("value"))


MAP_LOOKUP_DEFAULT_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_exists(props, '$.k')
            THEN CAST(json_extract(props, '$.k') AS BIGINT)
            ELSE -1 END AS value
FROM events
"""


def sink_value_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows made safe for a row-by-row SQL write."""
    return clean_sink_values(
        read_table(spark, data_dir, "traffic_monthly"),
        text_columns=("origin", "device"),
        number_columns=("users", "sessions", "pageviews"),
    )


SINK_VALUE_CLEANUP_SQL = """
SELECT date,
       CASE WHEN replace(origin, '''', '') IN ('nan', 'NaN') THEN NULL ELSE replace(origin, '''', '') END
         AS origin,
       property_id,
       CASE WHEN replace(device, '''', '') IN ('nan', 'NaN') THEN NULL ELSE replace(device, '''', '') END
         AS device,
       CASE WHEN isnan(users) THEN NULL ELSE users END AS users,
       CASE WHEN isnan(sessions) THEN NULL ELSE sessions END AS sessions,
       CASE WHEN isnan(pageviews) THEN NULL ELSE pageviews END AS pageviews,
       loaded_at
FROM traffic_monthly
"""

# --- calendar and keys ---------------------------------------------------------------------


def _distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_daily").select("date").distinct()


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each distinct date."""
    return _distinct_dates(spark, data_dir).select(
        "date",
        month_key("date").alias("year_month"),
        frac_of_month("date").alias("frac_of_month"),
        weekday("date").alias("weekday"),
        month_of_year("date").alias("month"),
        days_to_month_end("date").alias("days_end_month"),
    )


CALENDAR_FIELDS_SQL = """
SELECT date,
       CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
       round(day(date) / day(last_day(date + INTERVAL 1 DAY)), 2) AS frac_of_month,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(month(date) AS INTEGER) AS month,
       CAST(datediff('day', date, last_day(date)) AS INTEGER) AS days_end_month
FROM (SELECT DISTINCT date FROM traffic_daily)
"""


def publish_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day key, month key and audit stamp for each distinct date."""
    return _distinct_dates(spark, data_dir).select(
        "date",
        day_key("date").alias("day_key"),
        month_key("date").alias("month_key"),
        audit_stamp(settings.RUN_TS).alias("created_at"),
    )


PUBLISH_KEYS_SQL = """
SELECT date, strftime(date, '%Y%m%d') AS day_key,
       CAST(year(date) * 100 + month(date) AS INTEGER) AS month_key,
       '2024-09-21 06:00:00' AS created_at
FROM (SELECT DISTINCT date FROM traffic_daily)
"""


def current_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement of the append-only daily export once, in its newest version.

    Copies are merged before the versions are compared, and both steps combine rows before they
    shuffle, so a measurement exported thousands of times is never gathered.
    """
    daily = read_table(spark, data_dir, "traffic_daily")
    keys = ["date", "property_id", "device"]
    versions = daily.groupBy(*keys, "loaded_at").agg(F.first(F.struct(*daily.columns)).alias("row"))
    newest = versions.groupBy(*keys).agg(F.max_by("row", "loaded_at").alias("row"), F.count("*").alias("versions"))
    return newest.select("row.*", "versions")


CURRENT_DAILY_TRAFFIC_SQL = """
WITH v AS (SELECT DISTINCT ON (date, property_id, device, loaded_at) * FROM traffic_daily)
SELECT date, origin, property_id, device, users, sessions, pageviews, loaded_at,
       count(*) OVER (PARTITION BY date, property_id, device) AS versions
FROM v
QUALIFY row_number() OVER (PARTITION BY date, property_id, device ORDER BY loaded_at DESC) = 1
"""
