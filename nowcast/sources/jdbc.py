"""Reading from and merging into a SQL database over JDBC.

Reads push the filtering query to the database and, given a numeric or date column with
bounds, split it into ranges that executors read in parallel. Keyed writes stage the rows in
a table with Spark's parallel JDBC writer, then issue one set-based ``MERGE`` from the driver,
instead of one statement per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def quote_literal(value: str) -> str:
    """A SQL string literal with embedded apostrophes doubled."""
    return "'" + value.replace("'", "''") + "'"


def label_range_query(table: str, label: str, start: dt.date, end: dt.date, column: str = "origin") -> str:
    """Rows of one label, compared ignoring case and trailing blanks, in an inclusive date range."""
    return (
        f"SELECT * FROM {table} WHERE UPPER(RTRIM({column})) = UPPER(RTRIM({quote_literal(label)}))"
        f" AND date BETWEEN {quote_literal(start.isoformat())} AND {quote_literal(end.isoformat())}"
    )


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """The result of a query run by the database.

    With ``partition_column`` and bounds the query is wrapped as a derived table and read in
    ``num_partitions`` ranges in parallel; otherwise it is read by one task.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if schema:
        reader = reader.option("customSchema", schema)
    if partition_column:
        reader = (
            reader.option("dbtable", f"({query}) src")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    else:
        reader = reader.option("query", query)
    return reader.load()


def merge_statement(table: str, staging: str, key: str, columns: Sequence[str]) -> str:
    """``MERGE`` of a staging table into a target on one key: update every other column on a
    match, insert otherwise. Column names are quoted; the closing semicolon is part of it."""
    quoted = {c: '"' + c.replace('"', '""') + '"' for c in [key, *columns]}
    sets = ", ".join(f"{quoted[c]} = s.{quoted[c]}" for c in columns if c != key)
    names = ", ".join(quoted[c] for c in columns)
    values = ", ".join(f"s.{quoted[c]}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON t.{quoted[key]} = s.{quoted[key]} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values});"
    )


def upsert(df: DataFrame, url: str, table: str, key: str, properties: dict | None = None) -> None:
    """Stage the rows with a parallel JDBC write, then merge them into ``table`` in one statement."""
    staging = f"{table}_staging"
    props = dict(properties or {})
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, staging, properties=props)
    jvm = df.sparkSession.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for k, v in props.items():
        java_props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(table, staging, key, df.columns))
        conn.commit()
    finally:
        conn.close()


def truncate(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Remove all rows and keep the table definition: an overwrite that truncates."""
    df.limit(0).write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=dict(properties or {}))
