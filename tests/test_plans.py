"""Physical plans: pruned scans, pushed filters, no Python in feature plans, aggregation first."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from demandcast.operators import cleaning, features
from demandcast.plans import panels, quality
from demandcast.sources.tables import read_order_lines


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_panel_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(panels.build_daily_panel(spark, small_dir))
    assert "ReadSchema: struct<warehouse:string,date:string,order_demand:string>" in text
    assert "partial_sum" in text


def test_arrival_filter_reaches_the_scan(spark, small_dir):
    lines = read_order_lines(spark, small_dir).where(
        F.col("loaded_at") <= F.lit(dt.datetime(2015, 1, 1)))
    text = plan_text(cleaning.valid_lines(lines).select("warehouse", "date"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and "LessThanOrEqual(loaded_at" in pushed[0]


def test_feature_plans_have_no_python(spark, small_dir):
    df = panels.build_daily_panel(spark, small_dir)
    out = features.FourierTerms().transform(features.CalendarSignature().transform(df))
    text = plan_text(out)
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_catalog_join_follows_the_aggregate(spark, small_dir):
    text = plan_text(quality.unknown_product_report(spark, small_dir))
    assert "LeftAnti" not in text and "LeftOuter" in text
    join_at = text.index("LeftOuter")
    assert "HashAggregate" in text[join_at:]


def test_duplicate_report_combines_map_side(spark, small_dir):
    text = plan_text(quality.duplicate_delivery_report(spark, small_dir))
    assert "partial_count" in text and "partial_min_by" in text
