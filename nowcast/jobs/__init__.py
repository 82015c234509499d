"""Ready-made jobs over a folder of audience tables: one function of ``(spark, data_dir)`` each.

The data folder holds one Parquet file per table (``traffic_daily.parquet``,
``traffic_mtd.parquet``, ``traffic_monthly.parquet``, ``model_terms.parquet``, ...).
"""
