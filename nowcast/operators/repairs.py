"""Repairs of the traffic exports before a run: one label per site, rows a run can use, and
month-to-date figures where a load is missing.

Every step combines rows before it shuffles them, so neither a label nor a measurement exported
millions of times is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nowcast.functions.calendar import month_key
from nowcast.functions.metrics import METRICS
from nowcast.functions.text import fold_label
from nowcast.operators.aggregates import merge_copies
from nowcast.operators.audits import NATURAL_KEY


def together(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of several traffic tables, with the name of each row's table as ``source``."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("source"), "*") for name, df in tables.items()])


def property_labels(rows: DataFrame) -> DataFrame:
    """The one label of each property: ``property_id``, ``label``.

    Labels that differ only in case, blanks around them or Unicode form have the same name. A property
    gets its most frequent name, in that name's most frequent spelling; ties go to the first in
    code point order. A property without any named row has a NULL label.
    """
    counts = rows.groupBy("property_id", "origin").agg(F.count(F.lit(1)).alias("rows"))
    labels = counts.groupBy("origin").agg(F.sum("rows").alias("rows")).where("origin IS NOT NULL")
    named = labels.withColumn("name", fold_label("origin")).where("name != ''")
    spellings = named.groupBy("name").agg(F.min(F.struct(-F.col("rows"), "origin")).alias("first"))
    names = (
        counts.join(named.select("origin", "name"), "origin", "left").groupBy("property_id", "name").agg(F.sum("rows").alias("rows"))
        .groupBy("property_id").agg(F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("rows"), "name"))).alias("most"))
        .select("property_id", F.col("most.name").alias("name"))
    )
    return names.join(spellings, "name", "left").select("property_id", F.col("first.origin").alias("label"))


def repair_labels(rows: DataFrame) -> DataFrame:
    """Rows with the label of their property as ``origin`` and their own as ``stored_origin``."""
    labels = property_labels(rows).withColumnRenamed("property_id", "labelled")
    joined = rows.join(labels, F.col("property_id").eqNullSafe(F.col("labelled")), "left")
    return joined.select(*[F.col("label").alias("origin") if c == "origin" else c for c in rows.columns], F.col("origin").alias("stored_origin"))


def vet(rows: DataFrame) -> DataFrame:
    """Rows with a ``status``: ``missing`` a metric, ``superseded`` by a complete newer version,
    ``copy`` of a row that is used, or ``usable``.

    Copies are merged before the rows are shuffled, once, by key, and dealt out again at the end.
    """
    key = ["source", *NATURAL_KEY]
    complete = F.lit(True)
    for m in METRICS:
        complete &= F.col(m).isNotNull() & ~F.isnan(m)
    # A key's rows from the one to use on: complete ones first, the newest of them before the others.
    version = ["complete", "loaded_at", *[c for c in rows.columns if c not in [*key, "loaded_at"]]]
    ordered = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in version])
    newest = F.first("loaded_at").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    placed = merge_copies(rows).withColumn("complete", complete).withColumns({"newest": newest, "version": F.row_number().over(ordered)})
    status = (
        F.when(~F.col("complete"), "missing")
        .when(F.col("loaded_at") < F.col("newest"), "superseded")
        .when((F.col("version") > 1) | (F.col("place") > 1), "copy")
        .otherwise("usable")
    )
    places = placed.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return places.select(*rows.columns, status.alias("status"))


def newest_versions(rows: DataFrame) -> DataFrame:
    """Each measurement once, in its newest version."""
    others = [c for c in rows.columns if c not in NATURAL_KEY]
    newest = rows.groupBy(*NATURAL_KEY).agg(F.max(F.struct("loaded_at", *[c for c in others if c != "loaded_at"])).alias("newest"))
    return newest.select(*NATURAL_KEY, *[F.col(f"newest.{c}").alias(c) for c in others])


def fill_month_to_date(daily: DataFrame, month_to_date: DataFrame) -> DataFrame:
    """Month-to-date figures of every measured day, ``filled`` from daily figures where a load is missing.

    A missing day goes on from the latest earlier figure of its month: visits and pages of the days
    since are added, while visitors, who may come again, are at least as many as on the best of them.
    """
    columns = ["origin", *METRICS]

    def side(rows: DataFrame, name: str) -> DataFrame:
        values = newest_versions(rows).select(*NATURAL_KEY, F.struct(*columns).alias(name))
        return values.withColumn("no_device", F.col("device").isNull()).fillna("", ["device"])

    days = side(daily, "day").join(side(month_to_date, "known"), [*NATURAL_KEY, "no_device"], "full")
    days = days.withColumn("month", month_key("date"))
    series = ["property_id", "device", "no_device", "month"]
    by_date = Window.partitionBy(*series).orderBy("date")
    # A metric's parts of a month each begin with a known figure.
    days = days.withColumns({f"{m}_part": F.count(f"known.{m}").over(by_date) for m in METRICS})
    filled = {}
    for m in METRICS:
        part = Window.partitionBy(*series, f"{m}_part").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
        since = F.when(F.col(f"known.{m}").isNull(), F.col(f"day.{m}"))
        start = F.max(f"known.{m}").over(part)
        if m == "users":
            value = F.greatest(start, F.max(since).over(part))
        else:
            added = F.sum(since).over(part)
            value = F.coalesce(start + added, start, added)
        filled[m] = F.when(F.col("known").isNull(), value).otherwise(F.col(f"known.{m}"))
    return days.withColumns({f"{m}_filled": value for m, value in filled.items()}).select(
        "date", "property_id", F.when(~F.col("no_device"), F.col("device")).alias("device"),
        F.when(F.col("known").isNull(), F.col("day.origin")).otherwise(F.col("known.origin")).alias("origin"),
        *[F.col(f"{m}_filled").alias(m) for m in METRICS], F.col("known").isNull().alias("filled"),
    )
