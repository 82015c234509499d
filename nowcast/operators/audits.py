"""Data-quality audits of the traffic exports: repeats, restatements, late loads, label
variants and month-to-date counts that fall."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nowcast.functions.calendar import month_key, start_of_next_month
from nowcast.functions.text import fold_label

NATURAL_KEY = ("date", "property_id", "device")


def duplicate_rows(tables: Mapping[str, DataFrame], key: Sequence[str] = NATURAL_KEY) -> DataFrame:
    """Per table: all rows, distinct rows, extra copies and keys restated with 2+ distinct rows.

    Copies are counted by grouping on every column, which Spark pre-aggregates on the map side,
    so even a group of identical rows holding a large share of the table shrinks to one row per
    task before the shuffle; the distinct rows are then grouped by natural key. NULL equals
    NULL in both groupings.
    """
    parts = []
    for name, df in tables.items():
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = distinct.groupBy(*key).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
        )
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.count_if(F.col("versions") >= 2).alias("restated_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
                "restated_keys",
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def late_rows(df: DataFrame) -> DataFrame:
    """Per month of the observation date: all rows, rows loaded on or after the 1st of the next
    month (never seen by a live run of that month) and their share."""
    late = F.col("loaded_at") >= start_of_next_month("date")
    return (
        df.groupBy(month_key("date").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def label_variants(df: DataFrame, allowed: Sequence[str], column: str = "origin") -> DataFrame:
    """Stored labels that equal an allow-listed name after Unicode NFC, trimming and lower-casing,
    but not exactly.

    Labels are counted first, so the Python folding runs once per distinct label; the
    allow-list side is a literal of a few names.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    folded = counts.withColumn("_folded", fold_label(F.col(column)))
    names = df.sparkSession.createDataFrame([(name,) for name in allowed], "allowed string").withColumn(
        "_folded", fold_label(F.col("allowed"))
    )
    return (
        folded.join(F.broadcast(names), "_folded")
        .where(F.col(column) != F.col("allowed"))
        .select("allowed", F.col(column).alias("label"), "rows")
    )


def falling_month_to_date(df: DataFrame, metric: str = "users") -> DataFrame:
    """Month-to-date values that fall from one present day to the next within a month.

    Per key (property_id, device, date) the value of the latest load is used (ties: the greater
    value); NULL values are ignored. Flags each key whose value is below that of the nearest
    earlier present date of the same property, device and month.
    """
    latest = (
        df.where(F.col(metric).isNotNull() & ~F.isnan(F.col(metric)))
        .groupBy("property_id", "device", "date")
        .agg(F.max(F.struct("loaded_at", metric)).alias("_latest"))
        .select("property_id", "device", "date", F.col(f"_latest.{metric}").alias(metric))
    )
    w = Window.partitionBy("property_id", "device", month_key("date")).orderBy("date")
    return (
        latest.select(
            "property_id",
            "device",
            "date",
            metric,
            F.lag("date").over(w).alias("prev_date"),
            F.lag(metric).over(w).alias(f"prev_{metric}"),
        )
        .where(F.col(metric) < F.col(f"prev_{metric}"))
    )


def series_health(df: DataFrame, label: str = "origin") -> DataFrame:
    """Per label and month: rows, dates present, first and last date, days missing inside that
    span, natural keys restated with 2+ distinct rows, and rows loaded after the month ended.

    One scan: rows are merged into distinct rows with their copy counts (pre-aggregated on the
    map side, so a large group of identical copies shrinks before any shuffle), then per
    natural key, then per label and month; each level is smaller than the one before.
    """
    late = (F.col("loaded_at") >= start_of_next_month("date")).cast("long")
    distinct = (
        df.where(F.col(label).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("late_copies", F.col("copies") * late)
    )
    per_key = distinct.groupBy(label, *NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies"), F.sum("late_copies").alias("late_copies")
    )
    per_month = per_key.groupBy(label, month_key("date").alias("year_month")).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count_distinct("date").alias("dates_present"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("versions") >= 2).alias("restated_keys"),
        F.sum("late_copies").cast("long").alias("late_rows"),
    )
    return per_month.select(
        label,
        "year_month",
        "rows",
        "dates_present",
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1 - F.col("dates_present")).cast("long").alias("gap_days"),
        "restated_keys",
        "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
    )
