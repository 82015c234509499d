"""Declared schemas and readers for the traffic tables and the published result tables.

Every reader declares its schema instead of inferring it, so a file whose columns drift fails
at read time rather than producing a different plan. Filters applied to the returned
DataFrames on raw columns (dates, exact labels, load times) reach the Parquet scan as pushed
filters, and only the columns a plan uses are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRAFFIC_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("origin", StringType()),
        StructField("property_id", LongType()),
        StructField("device", StringType()),
        StructField("users", DoubleType()),
        StructField("sessions", DoubleType()),
        StructField("pageviews", DoubleType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

COLUMN_CATALOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("ordinal_position", IntegerType()),
        StructField("data_type", StringType()),
        StructField("is_nullable", StringType()),
    ]
)

MODEL_TERMS_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("position", IntegerType()),
        StructField("feature", StringType()),
        StructField("weight", DoubleType()),
    ]
)

EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

SCHEMAS = {
    "traffic_daily": TRAFFIC_SCHEMA,
    "traffic_mtd": TRAFFIC_SCHEMA,
    "traffic_monthly": TRAFFIC_SCHEMA,
    "column_catalog": COLUMN_CATALOG_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "events": EVENTS_SCHEMA,
}

TRAFFIC_TABLES = ("traffic_daily", "traffic_mtd", "traffic_monthly")

# Read-side stand-in for a quoted empty field, so that it stays distinct from NULL (an empty
# unquoted field) and can be turned back into empty text.
_EMPTY_TEXT_MARK = "\u0000empty\u0000"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def result_schema(kind: str, value_column: str) -> StructType:
    """Columns of a published result table: ``kind`` is day or month."""
    key, value = {"day": (StringType(), DoubleType()), "month": (IntegerType(), LongType())}[kind]
    return StructType([StructField("ukey", key), StructField(value_column, value), StructField("created_at", StringType())])


def published_table(catalog: DataFrame, kind: str) -> tuple[str, str]:
    """Name and value column of the catalogued table that holds the published ``kind`` results.

    It is the one whose three columns are a key of that kind, a value and the audit stamp; the
    catalog lists a few tables, so their columns fit on the driver.
    """
    key_type = {"day": "varchar", "month": "int"}[kind]
    columns: dict[str, list] = {}
    for row in catalog.orderBy("table_name", "ordinal_position").collect():
        columns.setdefault(row["table_name"], []).append(row)
    for name, (first, *rest) in columns.items():
        if (first["column_name"], first["data_type"]) == ("ukey", key_type) and len(rest) == 2 and rest[1]["column_name"] == "created_at":
            return name, rest[0]["column_name"]
    raise LookupError(f"the catalog lists no table of {kind} results")


def read_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Read a traffic table (daily, month-to-date or monthly) from Parquet with the declared schema."""
    return spark.read.schema(TRAFFIC_SCHEMA).parquet(path)


def read_traffic_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated traffic files: a header line, ISO dates and timestamps, '.' decimals.

    An empty unquoted field is NULL and a quoted empty string stays empty text. FAILFAST makes
    a date or number that does not parse fail the read instead of becoming NULL.
    """
    raw = (
        spark.read.schema(TRAFFIC_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_TEXT_MARK)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    text = [f.name for f in TRAFFIC_SCHEMA.fields if isinstance(f.dataType, StringType)]
    return raw.withColumns(
        {c: F.when(F.col(c) == F.lit(_EMPTY_TEXT_MARK), F.lit("")).otherwise(F.col(c)) for c in text}
    )


def write_traffic_csv(df: DataFrame, path: str) -> None:
    """Write traffic rows as CSV files that :func:`read_traffic_csv` reads back unchanged.

    Fields holding separators, quotes or line breaks are quoted, empty text is written as a
    quoted empty field and NULL as an empty unquoted one; surrounding blanks are kept.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
