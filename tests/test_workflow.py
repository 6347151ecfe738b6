"""Split, feature and baseline-workflow jobs against their reference SQL."""

from __future__ import annotations

import pytest

from demandcast.plans import baseline, featuresets, splits
from tests.compare import assert_same_rows

CASES = [
    ("calendar_time_split", splits.calendar_time_split, splits.CALENDAR_TIME_SPLIT_SQL),
    ("observed_time_split", splits.observed_time_split, splits.OBSERVED_TIME_SPLIT_SQL),
    ("rolling_origin_plan", splits.rolling_origin_plan, splits.ROLLING_ORIGIN_PLAN_SQL),
    ("test_window_caption", splits.test_window_caption, splits.TEST_WINDOW_CAPTION_SQL),
    ("calendar_signature", featuresets.calendar_signature, featuresets.CALENDAR_SIGNATURE_SQL),
    ("fourier_terms", featuresets.fourier_terms, featuresets.FOURIER_TERMS_SQL),
    ("warehouse_levels", featuresets.warehouse_levels, featuresets.WAREHOUSE_LEVELS_SQL),
    ("warehouse_dummies", featuresets.warehouse_dummies, featuresets.WAREHOUSE_DUMMIES_SQL),
    ("lag_features", featuresets.lag_features, featuresets.LAG_FEATURES_SQL),
    ("rolling_window_features", featuresets.rolling_window_features,
     featuresets.ROLLING_WINDOW_FEATURES_SQL),
    ("baseline_weekday_forecast", baseline.baseline_weekday_forecast,
     baseline.BASELINE_WEEKDAY_FORECAST_SQL),
    ("baseline_calibration", baseline.baseline_calibration, baseline.BASELINE_CALIBRATION_SQL),
    ("baseline_forecast_table", baseline.baseline_forecast_table, baseline.BASELINE_FORECAST_TABLE_SQL),
    ("baseline_accuracy_metrics", baseline.baseline_accuracy_metrics,
     baseline.BASELINE_ACCURACY_METRICS_SQL),
    ("baseline_future_forecast", baseline.baseline_future_forecast,
     baseline.BASELINE_FUTURE_FORECAST_SQL),
    ("holdout_tolerance_flags", baseline.holdout_tolerance_flags, baseline.HOLDOUT_TOLERANCE_FLAGS_SQL),
    ("tolerance_report", baseline.tolerance_report, baseline.TOLERANCE_REPORT_SQL),
    ("error_quartiles", baseline.error_quartiles, baseline.ERROR_QUARTILES_SQL),
    ("iqr_filtered_errors", baseline.iqr_filtered_errors, baseline.IQR_FILTERED_ERRORS_SQL),
    ("error_trend_lines", baseline.error_trend_lines, baseline.ERROR_TREND_LINES_SQL),
    ("error_diagnostics", baseline.error_diagnostics, baseline.ERROR_DIAGNOSTICS_SQL),
    ("forecast_comparison", baseline.forecast_comparison, baseline.FORECAST_COMPARISON_SQL),
    ("preview_head", baseline.preview_head, baseline.PREVIEW_HEAD_SQL),
    ("product_baseline_accuracy", baseline.product_baseline_accuracy,
     baseline.PRODUCT_BASELINE_ACCURACY_SQL),
    ("product_future_baseline_forecast", baseline.product_future_baseline_forecast,
     baseline.PRODUCT_FUTURE_BASELINE_FORECAST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir, rel_tol=1e-7)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, rel_tol=1e-7)
