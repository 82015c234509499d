"""Structured Streaming rollups over traffic rows as they arrive.

Each job is a streaming aggregation whose state lives in the checkpoint folder, written with
``foreachBatch`` into an append-only Parquet result table partitioned by month. A micro-batch
emits the *full* current value of every key it changed (update mode) and appends those rows
tagged with its batch id; a reader keeps each key's row from the newest batch. Replaying a
batch after a failure appends identical rows under the same id, which the reader collapses, so
a restart neither loses nor double-counts rows, and nothing is ever rewritten or deleted.

* :func:`daily_rollup` keeps counts per date, label and number of sessions, from which the
  allow-listed daily rollup is read; a row updates one small count of its own date however late it
  arrives (no watermark).
* :func:`running_month_totals` keeps per-label daily sums in state; the running sums are
  computed when the table is read, so a late row moves every later date of its month.
* :func:`monthly_cutoff_rollup` appends each batch's own on-time sums and late-row counts, which
  are added up when the table is read, whatever order the rows arrived in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from nowcast.functions.calendar import month_key, start_of_next_month
from nowcast.functions.metrics import METRICS, sum_or_zero, truncate_metric
from nowcast.operators.aggregates import rollup_of_values, session_values
from nowcast.operators.windows import running_sum

PARTITION = "year_month"

def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields])


SESSION_VALUES_SCHEMA = _schema(
    ("date", DateType()), ("year_month", IntegerType()), ("origin", StringType()), ("sessions", LongType()),
    ("users", LongType()), ("pageviews", LongType()), ("rows", LongType()),
)
DAILY_SUMS_SCHEMA = _schema(
    ("origin", StringType()), ("year_month", IntegerType()), ("date", DateType()), ("users", LongType()),
    ("sessions", LongType()),
)
CUTOFF_SCHEMA = _schema(
    ("origin", StringType()), ("year_month", IntegerType()), ("users_on_time", LongType()), ("late_rows", LongType()),
    ("newest_load", TimestampType()),
)


BATCH = "batch_id"


def read_table(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current rows of a streamed result table: for each key, the row of the newest batch."""
    stored = StructType([*schema.fields, StructField(BATCH, LongType())])
    rows = spark.read.schema(stored).parquet(path)
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).select(
        *schema.fieldNames()
    )


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty result table unless one exists (a restart keeps the existing rows)."""
    stored = StructType([*schema.fields, StructField(BATCH, LongType())])
    spark.createDataFrame([], stored).write.mode("ignore").partitionBy(PARTITION).parquet(path)


def append_batch(batch: DataFrame, path: str, schema: StructType, batch_id: int) -> None:
    """Append one micro-batch's rows, tagged with its id, to their month partitions."""
    (
        batch.select(*schema.fieldNames())
        .withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("append")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def _start(
    stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], name: str
) -> StreamingQuery:
    return (
        stream.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def daily_rollup(rows: DataFrame, allowed: Iterable[str], result_path: str, checkpoint: str) -> StreamingQuery:
    """Keep what a daily rollup over allow-listed labels needs current, one state row per date,
    label and number of sessions; read the rollup with :func:`daily_rollup_result`."""
    kept = rows.where(F.col("origin").isin(list(allowed))).select(
        "date", "origin", *[truncate_metric(m).alias(m) for m in METRICS]
    )
    values = session_values(kept, []).withColumn(PARTITION, month_key("date"))
    ensure_table(rows.sparkSession, result_path, SESSION_VALUES_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, result_path, SESSION_VALUES_SCHEMA, batch_id)

    return _start(values, checkpoint, sink, "daily_rollup")


def daily_rollup_result(spark: SparkSession, path: str) -> DataFrame:
    """One row per date: summed metrics, exact median sessions and distinct labels."""
    values = read_table(spark, path, SESSION_VALUES_SCHEMA, ["date", "origin", "sessions"])
    return rollup_of_values(values, []).select(
        "date", PARTITION, "users", "sessions", "sessions_median", "pageviews", "origins"
    )


def running_totals_result(spark: SparkSession, path: str) -> DataFrame:
    """Current per-label daily sums with their running month totals."""
    daily = read_table(spark, path, DAILY_SUMS_SCHEMA, ["origin", "date"])
    w = Window.partitionBy("origin", PARTITION).orderBy("date")
    return daily.withColumns(
        {"cum_sum_users": running_sum("users", w), "cum_sum_sessions": running_sum("sessions", w)}
    )


def running_month_totals(rows: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    """Keep each label's daily users and sessions current; read the running month totals with
    :func:`running_totals_result`."""
    kept = rows.where(F.col("origin").isNotNull()).select(
        "origin", "date", truncate_metric("users").alias("users"), truncate_metric("sessions").alias("sessions")
    )
    agg = kept.groupBy("origin", "date").agg(
        sum_or_zero("users").alias("users"), sum_or_zero("sessions").alias("sessions")
    ).withColumn(PARTITION, month_key("date"))
    spark = rows.sparkSession
    ensure_table(spark, result_path, DAILY_SUMS_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, result_path, DAILY_SUMS_SCHEMA, batch_id)

    return _start(agg, checkpoint, sink, "running_month_totals")


def monthly_cutoff_rollup(rows: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    """Per label and month: users of rows loaded before the month's cutoff (00:00 of the 1st of
    the next month) and the number of rows loaded at or after it.

    Each micro-batch appends its own sums; :func:`monthly_cutoff_result` takes every batch once
    and adds them up. No state is kept and none is closed, so a row counts in full however late
    or out of order it arrives.
    """
    labelled = rows.where(F.col("origin").isNotNull()).select(
        "origin",
        month_key("date").alias(PARTITION),
        start_of_next_month("date").cast("timestamp").alias("cutoff"),
        F.col("loaded_at").cast("timestamp").alias("loaded"),
        truncate_metric("users").alias("users"),
    )
    ensure_table(rows.sparkSession, result_path, CUTOFF_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        on_time = F.col("loaded") < F.col("cutoff")
        sums = batch.groupBy("origin", PARTITION).agg(
            sum_or_zero(F.when(on_time, F.col("users"))).alias("users_on_time"),
            F.count_if(~on_time).alias("late_rows"),
            F.max("loaded").alias("newest_load"),
        )
        append_batch(sums, result_path, CUTOFF_SCHEMA, batch_id)

    return _start(labelled, checkpoint, sink, "monthly_cutoff")


def monthly_cutoff_result(spark: SparkSession, path: str) -> DataFrame:
    """Sums of :func:`monthly_cutoff_rollup` per label and month, each micro-batch taken once.

    ``closed`` is true once any load has passed the month's cutoff; on-time rows that reach the
    stream after that still count.
    """
    stored = StructType([*CUTOFF_SCHEMA.fields, StructField(BATCH, LongType())])
    batches = spark.read.schema(stored).parquet(path).dropDuplicates(["origin", PARTITION, BATCH])
    newest = batches.agg(F.max("newest_load")).first()[0]
    cutoff = F.add_months(F.to_date(F.col(PARTITION).cast("string"), "yyyyMM"), 1).cast("timestamp")
    totals = batches.groupBy("origin", PARTITION).agg(
        F.sum("users_on_time").alias("users_on_time"), F.sum("late_rows").alias("late_rows")
    )
    return totals.withColumn("closed", F.lit(newest).cast("timestamp") >= cutoff)
