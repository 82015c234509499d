"""Every job that has its own SQL statement returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duckdb_result
from nowcast.jobs import audits, cleaning, features, outlook, publishing, repairs, rollups, series

CASES = [
    (cleaning.origin_filter_ci, cleaning.ORIGIN_FILTER_CI_SQL),
    (cleaning.date_range_filter, cleaning.DATE_RANGE_FILTER_SQL),
    (cleaning.as_of_snapshot, cleaning.AS_OF_SNAPSHOT_SQL),
    (cleaning.cast_metrics, cleaning.CAST_METRICS_SQL),
    (cleaning.extract_run_inputs, cleaning.EXTRACT_RUN_INPUTS_SQL),
    (cleaning.normalize_origin, cleaning.NORMALIZE_ORIGIN_SQL),
    (cleaning.drop_other_origins, cleaning.DROP_OTHER_ORIGINS_SQL),
    (cleaning.origin_filter_exact, cleaning.ORIGIN_FILTER_EXACT_SQL),
    (cleaning.stage_row_counts_job, cleaning.STAGE_ROW_COUNTS_SQL),
    (cleaning.strip_quotes_job, cleaning.STRIP_QUOTES_SQL),
    (cleaning.sanitize_label_job, cleaning.SANITIZE_LABEL_SQL),
    (cleaning.map_lookup_default_job, cleaning.MAP_LOOKUP_DEFAULT_SQL),
    (cleaning.sink_value_cleanup, cleaning.SINK_VALUE_CLEANUP_SQL),
    (cleaning.calendar_fields, cleaning.CALENDAR_FIELDS_SQL),
    (cleaning.publish_keys, cleaning.PUBLISH_KEYS_SQL),
    (publishing.schema_contract, publishing.SCHEMA_CONTRACT_SQL),
    (rollups.monthly_total, rollups.MONTHLY_TOTAL_SQL),
    (rollups.daily_sums, rollups.DAILY_SUMS_SQL),
    (rollups.daily_median, rollups.DAILY_MEDIAN_SQL),
    (rollups.daily_distinct_origins, rollups.DAILY_DISTINCT_ORIGINS_SQL),
    (rollups.daily_rollup, rollups.DAILY_ROLLUP_SQL),
    (rollups.latest_monthly_value, rollups.LATEST_MONTHLY_VALUE_SQL),
    (rollups.origin_monthly_report, rollups.ORIGIN_MONTHLY_REPORT_SQL),
    (series.month_running_sum, series.MONTH_RUNNING_SUM_SQL),
    (series.lag_diff, series.LAG_DIFF_SQL),
    (series.rolling_median, series.ROLLING_MEDIAN_SQL),
    (series.rolling_cv, series.ROLLING_CV_SQL),
    (series.rolling_cv_full, series.ROLLING_CV_FULL_SQL),
    (series.rolling_features, series.ROLLING_FEATURES_SQL),
    (series.target_diff, series.TARGET_DIFF_SQL),
    (series.first_n_per_month, series.FIRST_N_PER_MONTH_SQL),
    (series.month_lag_join, series.MONTH_LAG_JOIN_SQL),
    (series.month_trend, series.MONTH_TREND_SQL),
    (series.target_join, series.TARGET_JOIN_SQL),
    (series.attach_baseline, series.ATTACH_BASELINE_SQL),
    (series.first_n_mean, series.FIRST_N_MEAN_SQL),
    (series.latest_period_rows, series.LATEST_PERIOD_ROWS_SQL),
    (series.daily_partial_join, series.DAILY_PARTIAL_JOIN_SQL),
    (series.daily_vs_partial, series.DAILY_VS_PARTIAL_SQL),
    (series.same_day_last_month, series.SAME_DAY_LAST_MONTH_SQL),
    (series.last_month_comparison, series.LAST_MONTH_COMPARISON_SQL),
    (series.validate_one_to_one, series.VALIDATE_ONE_TO_ONE_SQL),
    (audits.duplicate_row_audit, audits.DUPLICATE_ROW_AUDIT_SQL),
    (audits.late_row_report, audits.LATE_ROW_REPORT_SQL),
    (audits.mtd_monotonic_check, audits.MTD_MONOTONIC_CHECK_SQL),
    (audits.origin_series_health, audits.ORIGIN_SERIES_HEALTH_SQL),
    (audits.origin_label_variants, audits.ORIGIN_LABEL_VARIANTS_SQL),
    (features.feature_table, features.FEATURE_TABLE_SQL),
    (features.feature_table_basic, features.FEATURE_TABLE_BASIC_SQL),
    (features.feature_table_by_origin, features.FEATURE_TABLE_BY_ORIGIN_SQL),
    (features.training_table, features.TRAINING_TABLE_SQL),
    (features.training_table_by_origin, features.TRAINING_TABLE_BY_ORIGIN_SQL),
    (features.model_score, features.MODEL_SCORE_SQL),
    (publishing.predict_outputs, publishing.PREDICT_OUTPUTS_SQL),
    (features.model_score_basic, features.MODEL_SCORE_BASIC_SQL),
    (outlook.audience_outlook, outlook.AUDIENCE_OUTLOOK_SQL),
    (outlook.published_accuracy, outlook.PUBLISHED_ACCURACY_SQL),
    (outlook.backfill_publish, outlook.BACKFILL_PUBLISH_SQL),
    (outlook.estimate_range, outlook.ESTIMATE_RANGE_SQL),
    (outlook.compare_models, outlook.COMPARE_MODELS_SQL),
    (repairs.repair_origin_labels, repairs.REPAIR_ORIGIN_LABELS_SQL),
    (repairs.vet_inputs, repairs.VET_INPUTS_SQL),
    (repairs.fill_month_to_date, repairs.FILL_MONTH_TO_DATE_SQL),
    (repairs.month_change_drivers, repairs.MONTH_CHANGE_DRIVERS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_its_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir).toPandas(), duckdb_result(sf_dir, sql))


ODD_SAFE = [c for c in CASES if c[0] not in (cleaning.cast_metrics, cleaning.extract_run_inputs)]


@pytest.mark.parametrize("job, sql", ODD_SAFE, ids=[job.__name__ for job, _ in ODD_SAFE])
def test_job_matches_its_sql_on_odd_rows(spark, job, sql):
    """The small copy with NULL metrics and labels, repeated rows and repeated keys."""
    import os

    from table_checks import data_root

    odd = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, odd).toPandas(), duckdb_result(odd, sql))


def test_strict_cast_fails_on_missing_metric(spark):
    import os

    from table_checks import data_root

    with pytest.raises(Exception, match="missing value"):
        cleaning.cast_metrics(spark, os.path.join(data_root(), "odd")).collect()
