"""Jobs that repair the traffic tables before a run, and explain a month's change by site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nowcast.functions.calendar import month_key, shift_month_key
from nowcast.functions.metrics import sum_or_zero, truncate_metric
from nowcast.operators import repairs
from nowcast.session import files_kept_open, scratch_path
from nowcast.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    names = {"daily": "traffic_daily", "month_to_date": "traffic_mtd", "monthly": "traffic_monthly"}
    return repairs.together({source: read_table(spark, data_dir, name) for source, name in names.items()})


ALL_TABLES_SQL = """
SELECT 'daily' AS source, * FROM traffic_daily UNION ALL SELECT 'month_to_date', * FROM traffic_mtd
UNION ALL SELECT 'monthly', * FROM traffic_monthly"""


def repair_origin_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All traffic rows, each with the one label of its property, so respelled rows count again."""
    return repairs.repair_labels(_tables(spark, data_dir))


PROPERTY_LABELS_SQL = r"""
named AS (
  SELECT property_id, origin, NULLIF(lower(regexp_replace(nfc_normalize(origin), '^\s+|\s+$', '', 'g')), '') AS name FROM t),
spelling AS (
  SELECT name, origin FROM named WHERE name IS NOT NULL GROUP BY name, origin
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, origin) = 1),
label AS (
  SELECT property_id, spelling.origin AS label
  FROM (SELECT property_id, name FROM named WHERE name IS NOT NULL GROUP BY property_id, name
        QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY count(*) DESC, name) = 1)
  JOIN spelling USING (name))"""

REPAIR_ORIGIN_LABELS_SQL = f"""
WITH t AS ({ALL_TABLES_SQL}),{PROPERTY_LABELS_SQL}
SELECT source, date, label AS origin, property_id, device, users, sessions, pageviews, loaded_at, origin AS stored_origin
FROM t LEFT JOIN label USING (property_id)
"""


def vet_inputs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Split all traffic rows into clean tables and a quarantine, and return both with their status.

    They are written below ``path`` (by default a new scratch folder): ``clean`` holds the usable rows and
    ``quarantine`` all others, each in one folder per table.
    """
    path = path or scratch_path(spark, "vetted")
    vetted = repairs.vet(_tables(spark, data_dir))
    part = F.when(F.col("status") == "usable", "clean").otherwise("quarantine")
    with files_kept_open(spark):
        vetted.withColumn("part", part).write.partitionBy("part", "source").parquet(path)
    return spark.read.schema(vetted.withColumn("part", part).schema).parquet(path).select(*vetted.columns)


VETTED_SQL = """
k AS (
  SELECT *, users IS NULL OR isnan(users) OR sessions IS NULL OR isnan(sessions) OR pageviews IS NULL OR isnan(pageviews) AS missing
  FROM t),
v AS (
  SELECT * EXCLUDE (missing), CASE
    WHEN missing THEN 'missing'
    WHEN loaded_at < max(loaded_at) FILTER (WHERE NOT missing) OVER (PARTITION BY source, date, property_id, device) THEN 'superseded'
    WHEN row_number() OVER (PARTITION BY source, date, property_id, device, loaded_at, missing) > 1 THEN 'copy'
    ELSE 'usable' END AS status
  FROM k)"""

VET_INPUTS_SQL = f"WITH t AS ({ALL_TABLES_SQL}),{VETTED_SQL} SELECT * FROM v"


def fill_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-to-date table with a figure for every measured day, also where a load is missing."""
    return repairs.fill_month_to_date(read_table(spark, data_dir, "traffic_daily"), read_table(spark, data_dir, "traffic_mtd"))


def _filled_sql(metric: str, since: str) -> str:
    """A missing figure: the latest earlier one of the month and the days after it."""
    start = f"""(SELECT struct_pack(d := m.date, v := m.{metric}) FROM m
     WHERE m.property_id = d.property_id AND m.device IS NOT DISTINCT FROM d.device AND m.{metric} IS NOT NULL
       AND m.date < d.date AND date_trunc('month', m.date) = date_trunc('month', d.date) ORDER BY m.date DESC LIMIT 1)"""
    days = f"""(SELECT {since}(e.{metric}) FROM d e
     WHERE e.property_id = d.property_id AND e.device IS NOT DISTINCT FROM d.device AND e.date <= d.date
       AND date_trunc('month', e.date) = date_trunc('month', d.date) AND e.date > COALESCE({start}.d, DATE '0001-01-01'))"""
    if since == "max":
        return f"greatest({start}.v, {days})"
    return f"COALESCE({start}.v + {days}, {start}.v, {days})"


FILL_MONTH_TO_DATE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (date, property_id, device) * FROM traffic_daily ORDER BY loaded_at DESC),
m AS (SELECT DISTINCT ON (date, property_id, device) * FROM traffic_mtd ORDER BY loaded_at DESC)
SELECT date, property_id, device, origin, users, sessions, pageviews, false AS filled FROM m
UNION ALL
SELECT date, property_id, device, origin, {_filled_sql('users', 'max')}, {_filled_sql('sessions', 'sum')},
       {_filled_sql('pageviews', 'sum')}, true
FROM d WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.date = d.date AND m.property_id = d.property_id AND m.device IS NOT DISTINCT FROM d.device)
"""


def month_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each network's change in monthly users by site: which came, went, grew or shrank, by effect.

    Counts usable monthly rows under their property's one label, so a respelled or restated row never
    makes a site come or go.
    """
    rows = _tables(spark, data_dir)
    usable = repairs.vet(repairs.together({"monthly": read_table(spark, data_dir, "traffic_monthly")})).where("status = 'usable'")
    month = month_key("date")
    sums = usable.groupBy("property_id", month.alias("year_month")).agg(sum_or_zero(truncate_metric("users")).alias("users"))
    sums = sums.join(repairs.property_labels(rows).where("label IS NOT NULL"), "property_id")

    # A month's users count for it and, as the previous ones, for the month after.
    both = F.array(
        F.struct(F.col("year_month"), F.col("users").alias("now"), F.lit(None).cast("long").alias("before")),
        F.struct(shift_month_key(F.col("year_month"), 1).alias("year_month"), F.lit(None).cast("long").alias("now"), F.col("users").alias("before")),
    )
    sites = sums.select(F.col("label").alias("origin"), "property_id", F.inline(both)).groupBy("origin", "year_month", "property_id").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    network = Window.partitionBy("origin", "year_month")
    change = F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))
    explained = sites.withColumns({
        "change": change, "in_month": F.count("now").over(network), "in_previous": F.count("before").over(network),
        "network_change": F.sum(change).over(network), "place": F.rank().over(network.orderBy(F.desc(F.abs(change)))),
    }).where("in_month > 0 AND in_previous > 0")
    return explained.select(
        "origin", "year_month", "property_id", F.coalesce("now", F.lit(0)).alias("users"), F.coalesce("before", F.lit(0)).alias("previous_users"),
        "change", F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "gone").otherwise("stayed").alias("kind"),
        "network_change", "place",
    )


MONTH_CHANGE_DRIVERS_SQL = f"""
WITH t AS ({ALL_TABLES_SQL}),{PROPERTY_LABELS_SQL},{VETTED_SQL},
s AS (
  SELECT label AS origin, property_id, date_trunc('month', date) AS month, CAST(SUM(CAST(trunc(users) AS BIGINT)) AS BIGINT) AS users
  FROM v JOIN label USING (property_id) WHERE source = 'monthly' AND status = 'usable' GROUP BY ALL),
n AS (SELECT DISTINCT origin, month FROM s),
e AS (SELECT a.* FROM n a JOIN n b ON a.origin = b.origin AND a.month = b.month + INTERVAL 1 MONTH),
p AS (
  SELECT DISTINCT e.origin, e.month, s.property_id FROM e JOIN s ON s.origin = e.origin AND s.month IN (e.month, e.month - INTERVAL 1 MONTH)),
c AS (
  SELECT p.origin, CAST(strftime(p.month, '%Y%m') AS INTEGER) AS year_month, p.property_id, COALESCE(a.users, 0) AS users,
         COALESCE(b.users, 0) AS previous_users, COALESCE(a.users, 0) - COALESCE(b.users, 0) AS change,
         CASE WHEN b.users IS NULL THEN 'new' WHEN a.users IS NULL THEN 'gone' ELSE 'stayed' END AS kind
  FROM p LEFT JOIN s a ON a.origin = p.origin AND a.property_id = p.property_id AND a.month = p.month
  LEFT JOIN s b ON b.origin = p.origin AND b.property_id = p.property_id AND b.month = p.month - INTERVAL 1 MONTH)
SELECT *, CAST(SUM(change) OVER (PARTITION BY origin, year_month) AS BIGINT) AS network_change,
       CAST(rank() OVER (PARTITION BY origin, year_month ORDER BY abs(change) DESC) AS INTEGER) AS place
FROM c
"""
