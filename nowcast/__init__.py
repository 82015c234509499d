"""nowcast: predict a month's audience total while the month is still running, on Spark.

The package turns daily, monthly and month-to-date traffic tables into calendar time-series
features, training tables and scored results, and publishes keyed result tables.

Layout:

* ``nowcast.functions``  Column -> Column helpers (calendar, metric, text and map functions).
* ``nowcast.operators``  DataFrame -> DataFrame building blocks (filters, aggregates, windows,
  joins, audits). Every operator takes ``keys``, the list of series columns, so one job can
  process one series (``keys=[]``) or many at once.
* ``nowcast.sources``    Readers with declared schemas (Parquet, CSV, JDBC) and sinks
  (schema contract, value cleanup, append and keyed upsert).
* ``nowcast.plans``      Composed plans: feature tables, training tables, scoring, the
  publishing job and model fitting.
* ``nowcast.streaming``  Structured Streaming versions of the rollups.
* ``nowcast.jobs``       Ready-made jobs over a folder of traffic tables, one function of
  ``(spark, data_dir)`` per job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
