"""Plan shape: filters reach the scan, each raw table is read once, rolling blocks share one
window shuffle, and no Python runs in the feature plans."""

from __future__ import annotations

import re

from nowcast.jobs import cleaning, features, series


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exact_label_filter_is_pushed_to_the_scan(spark, sf_dir):
    plan = plan_text(cleaning.drop_other_origins(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(origin,RED Ondas\)", plan) or "In(origin" in plan


def test_date_and_load_time_filters_are_pushed(spark, sf_dir):
    assert "GreaterThanOrEqual(date" in plan_text(cleaning.date_range_filter(spark, sf_dir))
    assert "LessThanOrEqual(loaded_at" in plan_text(cleaning.as_of_snapshot(spark, sf_dir))


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_text(features.model_score(spark, sf_dir))
    for scan in re.findall(r"FileScan parquet \[([^\]]*)\]", plan):
        assert "loaded_at" not in scan and "property_id" not in scan


def test_feature_table_scans_each_raw_table_once(spark, sf_dir):
    for job in (features.feature_table, features.feature_table_by_origin):
        plan = plan_text(job(spark, sf_dir))
        for table in ("traffic_daily", "traffic_mtd", "traffic_monthly"):
            assert len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan)) == 1, (job.__name__, table)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_rolling_block_is_one_window_shuffle(spark, sf_dir):
    plan = plan_text(series.rolling_features(spark, sf_dir))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 3  # values counted, the rollup, the window
    assert plan.count("Window [") == 1


def test_multi_series_plans_never_gather_into_one_partition(spark, sf_dir):
    for job in (features.feature_table_by_origin, features.training_table_by_origin, series.rolling_features,
                series.last_month_comparison, series.latest_period_rows):
        plan = plan_text(job(spark, sf_dir))
        assert "SinglePartition" not in plan, job.__name__
