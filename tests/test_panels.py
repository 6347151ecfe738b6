"""Cleaning and panel jobs against their reference SQL, on regular and odd data."""

from __future__ import annotations

import pytest

from demandcast.plans import panels, quality
from tests.compare import assert_same_rows

CASES = [
    ("daily_demand_panel", panels.daily_demand_panel, panels.DAILY_DEMAND_PANEL_SQL),
    ("lineitem_daily_demand", panels.lineitem_daily_demand, panels.LINEITEM_DAILY_DEMAND_SQL),
    ("clean_order_lines", quality.clean_order_lines, quality.CLEAN_ORDER_LINES_SQL),
    ("rejected_lines_quarantine", quality.rejected_lines_quarantine, quality.REJECTED_LINES_SQL),
    ("rejection_summary", quality.rejection_summary, quality.REJECTION_SUMMARY_SQL),
    ("duplicate_delivery_report", quality.duplicate_delivery_report, quality.DUPLICATE_DELIVERIES_SQL),
    ("late_arrival_profile", quality.late_arrival_profile, quality.LATE_ARRIVAL_PROFILE_SQL),
    ("unknown_product_report", quality.unknown_product_report, quality.UNKNOWN_PRODUCTS_SQL),
    ("category_mismatch_report", quality.category_mismatch_report, quality.CATEGORY_MISMATCH_SQL),
    ("product_daily_panel", panels.product_daily_panel, panels.PRODUCT_DAILY_PANEL_SQL),
    ("category_weekly_demand", panels.category_weekly_demand, panels.CATEGORY_WEEKLY_DEMAND_SQL),
    ("warehouse_monthly_demand", panels.warehouse_monthly_demand, panels.WAREHOUSE_MONTHLY_DEMAND_SQL),
    ("gap_filled_daily_panel", panels.gap_filled_daily_panel, panels.GAP_FILLED_DAILY_PANEL_SQL),
    ("series_gap_profile", panels.series_gap_profile, panels.SERIES_GAP_PROFILE_SQL),
    ("series_profile", panels.series_profile, panels.SERIES_PROFILE_SQL),
    ("events_subdaily_resample", panels.events_subdaily_resample, panels.EVENTS_SUBDAILY_RESAMPLE_SQL),
    ("events_future_frame", panels.events_future_frame, panels.EVENTS_FUTURE_FRAME_SQL),
    ("future_frame_six_months", panels.future_frame_six_months, panels.FUTURE_FRAME_SIX_MONTHS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("folder,rows,total", [("sf0.001", 2462, 75614.0), ("sf0.01", 8628, 747727.0)])
def test_lineitem_panel_size_and_total(spark, folder, rows, total):
    import os
    from tests.conftest import data_root
    from pyspark.sql import functions as F
    df = panels.lineitem_daily_demand(spark, os.path.join(data_root(), folder))
    got = df.agg(F.count(F.lit(1)).alias("n"), F.sum("daily_demand").alias("s")).first()
    assert (got.n, got.s) == (rows, total)
