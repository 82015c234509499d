"""Streaming rollups: restarting from the checkpoint neither loses nor double-counts rows, and
the final tables equal the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_checks import assert_same_rows
from nowcast.jobs import rollups as batch_rollups
from nowcast.jobs import series as batch_series
from nowcast.jobs import settings
from nowcast.sources.tables import TRAFFIC_SCHEMA, read_table
from nowcast.streaming import rollups


def _land(table, folder, parts):
    """Write load-time slices of a table as separate files, oldest first."""
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    for i, (low, high) in parts:
        table.where((micros >= low) & (micros < high)).coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i:04d}"))


def test_streams_survive_restarts(spark, smoke_dir, tmp_path):
    table = read_table(spark, smoke_dir, "traffic_daily")
    micros = table.select(F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("m"))
    cuts = sorted(set(micros.approxQuantile("m", [i / 6 for i in range(1, 6)], 0.001)))
    bounds = [0, *[int(c) for c in cuts], 2**62]
    slices = list(enumerate(zip(bounds[:-1], bounds[1:])))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def run_all():
        rows = (
            spark.readStream.schema(TRAFFIC_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(landing, "*"))
        )
        rollups.daily_rollup(rows, settings.NETWORK_ALLOW_LIST, f"{out}/daily", f"{out}/ck-daily").awaitTermination()
        rollups.running_month_totals(rows, f"{out}/running", f"{out}/ck-running").awaitTermination()
        rollups.monthly_cutoff_rollup(rows, f"{out}/cutoff", f"{out}/ck-cutoff").awaitTermination()

    half = len(slices) // 2
    _land(table, landing, slices[:half])
    run_all()
    _land(table, landing, slices[half:])
    run_all()
    run_all()  # nothing new: a restart must not count anything twice

    daily = rollups.daily_rollup_result(spark, f"{out}/daily")
    assert_same_rows(daily.toPandas(), batch_rollups.daily_rollup(spark, smoke_dir).toPandas())
    running = rollups.running_totals_result(spark, f"{out}/running").select(
        "origin", "date", "cum_sum_users", "cum_sum_sessions"
    )
    assert_same_rows(running.toPandas(), batch_series.month_running_sum(spark, smoke_dir).toPandas())
    cutoff = rollups.monthly_cutoff_result(spark, f"{out}/cutoff").drop("closed").toPandas()
    labelled = batch_rollups.labelled(spark, smoke_dir)
    late = F.col("loaded_at") >= F.add_months(F.trunc("date", "month"), 1).cast("timestamp_ntz")
    expected = labelled.groupBy("origin", (F.year("date") * 100 + F.month("date")).cast("int").alias("year_month")).agg(
        F.coalesce(F.sum(F.when(~late, F.col("users"))), F.lit(0)).cast("long").alias("users_on_time"),
        F.count_if(late).alias("late_rows"),
    )
    assert_same_rows(cutoff, expected.toPandas())


def test_monthly_cutoff_counts_rows_in_any_arrival_order(spark, tmp_path):
    """Made-up loads: January rows that reach the stream after February's, and a replayed batch."""
    import datetime as dt

    def row(day, users, loaded):
        return (dt.date.fromisoformat(day), "a", 1, None, float(users), 1.0, 1.0, dt.datetime.fromisoformat(loaded))

    loads = [
        [row("2024-02-03", 5, "2024-02-04")], [row("2024-02-20", 7, "2024-03-02")],
        [row("2024-01-10", 100, "2024-01-11"), row("2024-01-31", 9, "2024-02-01")],
    ]
    results = []
    for name, order in (("forward", loads), ("backward", loads[::-1])):
        for i, rows in enumerate(order):
            spark.createDataFrame(rows, TRAFFIC_SCHEMA).coalesce(1).write.parquet(str(tmp_path / name / str(i)))
            stream = spark.readStream.schema(TRAFFIC_SCHEMA).parquet(str(tmp_path / name / "*"))
            out = str(tmp_path / f"{name}-out")
            rollups.monthly_cutoff_rollup(stream, out, str(tmp_path / f"{name}-state")).awaitTermination()
        again = spark.read.parquet(out).where("batch_id = 0")
        again.write.mode("append").partitionBy("year_month").parquet(str(tmp_path / f"{name}-replay"))
        spark.read.parquet(out).write.mode("append").partitionBy("year_month").parquet(str(tmp_path / f"{name}-replay"))
        results += [sorted(map(tuple, rollups.monthly_cutoff_result(spark, path).collect())) for path in (out, f"{tmp_path}/{name}-replay")]
    assert results == [[("a", 202401, 100, 1, True), ("a", 202402, 5, 1, True)]] * 4
