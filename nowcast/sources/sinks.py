"""Writers for result tables: the column contract, append and keyed upsert.

A keyed result table is an append-only Parquet dataset partitioned by a period derived from
the key (the month of a day key, or the month key itself), with a version number on every row.
An upsert appends its rows under a new version; a reader keeps, for each key, the rows of its
newest version. Nothing is ever deleted or rewritten, so a failed or repeated write cannot
lose rows, a repeated upsert reads back the same table, and a reader that asks for some months
reads only their partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PERIOD = "period"
VERSION = "version"


class ColumnMismatch(ValueError):
    """Raised instead of writing when a result's columns differ from the target's."""


def column_report(catalog: DataFrame, candidate: Sequence[str]) -> DataFrame:
    """Compare candidate column names with every catalogued table, position by position.

    One row per table and position ``1..max(table length, len(candidate))``: ``expected`` (the
    catalogued name or NULL), ``actual`` (the candidate name or NULL), ``matches`` (exact,
    case-sensitive; NULL on either side is false) and ``table_ok`` (every position matches).
    """
    names = F.array(*[F.lit(c) for c in candidate]) if candidate else F.array().cast("array<string>")
    # One pass: each table's columns as a position -> name map (a table has few columns).
    tables = catalog.groupBy("table_name").agg(
        F.max("ordinal_position").alias("_n"),
        F.map_from_entries(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("_columns"),
    )
    positions = tables.select(
        "table_name",
        "_columns",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("_n"), F.lit(len(candidate))))).alias("position"),
    )
    report = positions.select(
        "table_name",
        F.col("position").cast("int").alias("position"),
        F.try_element_at(F.col("_columns"), F.col("position")).alias("expected"),
        F.try_element_at(names, F.col("position")).alias("actual"),
    )
    report = report.withColumn("matches", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))
    return report.withColumn("table_ok", F.bool_and("matches").over(Window.partitionBy("table_name")))


def check_columns(df: DataFrame, catalog: DataFrame, table: str) -> None:
    """Refuse a write unless the frame's columns equal the target's in name, case and order.

    The target is looked up by name ignoring case, as a case-insensitive catalog does. Raises
    :class:`ColumnMismatch` listing every differing position; a missing table also raises.
    """
    wanted = catalog.where(F.lower("table_name") == F.lit(table.lower()))
    rows = column_report(wanted, df.columns).where(~F.col("matches")).orderBy("table_name", "position").collect()
    tables = wanted.select("table_name").distinct().limit(2).collect()
    if not tables:
        raise ColumnMismatch(f"table {table!r} is not in the catalog")
    if rows:
        detail = ", ".join(f"{r['position']}: expected {r['expected']!r}, got {r['actual']!r}" for r in rows)
        raise ColumnMismatch(f"columns of {table!r} differ: {detail}")


def append(df: DataFrame, path: str, catalog: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table whose catalogued columns they match; else raise and write nothing."""
    check_columns(df, catalog, table)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_keyed(df: DataFrame, path: str, period: Column, version: int = 0) -> None:
    """Create a keyed result table at a new path, its rows under ``version``."""
    (
        df.withColumn(PERIOD, period.cast("string"))
        .withColumn(VERSION, F.lit(version).cast("long"))
        .write.mode("errorifexists")
        .partitionBy(PERIOD)
        .parquet(path)
    )


def read_keyed(spark: SparkSession, path: str, schema, key: str = "ukey") -> DataFrame:
    """The current rows of a keyed table: for each key, the rows of its newest version.

    Rows with a NULL key never match another row, so all of them are kept, and they bypass the
    per-key window (which would otherwise gather every NULL-key row into one partition). A
    window partition is one key's versions.
    """
    stored = StructType([*schema.fields, StructField(VERSION, LongType())])
    table = spark.read.schema(stored).parquet(path)
    columns = [F.col(f.name).cast(f.dataType) for f in schema.fields]
    keyed = table.where(F.col(key).isNotNull())
    newest = F.max(VERSION).over(Window.partitionBy(key))
    current = keyed.withColumn("_newest", newest).where(F.col(VERSION) == F.col("_newest"))
    return current.select(*columns).unionByName(table.where(F.col(key).isNull()).select(*columns))


def next_version(spark: SparkSession, path: str) -> int:
    """One more than the newest version written to a keyed table (one small aggregate)."""
    newest = spark.read.schema(StructType([StructField(VERSION, LongType())])).parquet(path).agg(F.max(VERSION)).first()[0]
    return 0 if newest is None else int(newest) + 1


def latest_per_key(df: DataFrame, key: str, order_by: str | None) -> DataFrame:
    """One row per key: the last by ``order_by``; without it, a repeated key is an error.

    NULL keys never match anything, so every NULL-key row is kept.
    """
    if order_by is None:
        repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").limit(1).collect()
        if repeated:
            raise ValueError(f"source repeats key {repeated[0][key]!r} and no order column was given")
        return df
    w = Window.partitionBy(key).orderBy(F.col(order_by).desc())
    ranked = df.where(F.col(key).isNotNull()).withColumn("_rank", F.row_number().over(w))
    last = ranked.where(F.col("_rank") == 1).drop("_rank", order_by)
    return last.unionByName(df.where(F.col(key).isNull()).drop(order_by))


def upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    key: str,
    period: Column,
    order_by: str | None = None,
    version: int | None = None,
) -> int:
    """Merge rows into a keyed table on ``key``; returns the version written.

    Read back with :func:`read_keyed`, a key present in the source shows the source's values
    (NULL values included), a new key is inserted and every other key keeps its rows. A NULL
    key never matches. Duplicate source keys resolve to the last row by ``order_by`` (an error
    without it). The source rows are appended under the next version, to their periods'
    partitions only.

    One writer at a time: two that run together could take the same version. Writers that must
    overlap pass ``version`` themselves.
    """
    rows = latest_per_key(source, key, order_by)
    version = next_version(spark, path) if version is None else version
    (
        rows.withColumn(PERIOD, period.cast("string"))
        .withColumn(VERSION, F.lit(version).cast("long"))
        .write.mode("append")
        .partitionBy(PERIOD)
        .parquet(path)
    )
    return version
