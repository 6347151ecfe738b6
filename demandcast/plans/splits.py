"""Split jobs: 12-month holdout (calendar and observed readings), rolling origins, caption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import split
from demandcast.plans.panels import DAILY_DEMAND_PANEL_SQL, build_daily_panel
from demandcast.session import cut_lineage

CALENDAR_TIME_SPLIT_SQL = f"""
WITH p AS ({DAILY_DEMAND_PANEL_SQL}),
c AS (SELECT CAST(max(date) - INTERVAL 12 MONTH AS DATE) AS cutoff FROM p)
SELECT p.warehouse, p.date, p.daily_demand, 1::INTEGER AS slice_id,
       CASE WHEN p.date > c.cutoff THEN 'testing' ELSE 'training' END AS role
FROM p, c
"""

OBSERVED_TIME_SPLIT_SQL = f"""
WITH p AS ({DAILY_DEMAND_PANEL_SQL}),
d AS (SELECT DISTINCT date FROM p),
k AS (SELECT count(*) AS k FROM d
      WHERE date < (SELECT CAST(min(date) + INTERVAL 12 MONTH AS DATE) FROM p)),
r AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS rn FROM d)
SELECT p.warehouse, p.date, p.daily_demand, 1::INTEGER AS slice_id,
       CASE WHEN r.rn <= k.k THEN 'testing' ELSE 'training' END AS role
FROM p JOIN r ON p.date = r.date, k
"""

ROLLING_ORIGIN_PLAN_SQL = f"""
WITH p AS ({DAILY_DEMAND_PANEL_SQL}),
b AS (SELECT s AS slice_id,
             CAST(last - to_months(12 * s) AS DATE) AS lo,
             CAST(last - to_months(12 * (s - 1)) AS DATE) AS hi
      FROM (SELECT max(date) AS last FROM p), range(1, 5) t(s))
SELECT b.slice_id::INTEGER AS slice_id, p.warehouse, p.date, p.daily_demand,
       CASE WHEN p.date > b.lo THEN 'testing' ELSE 'training' END AS role
FROM p JOIN b ON p.date <= b.hi
"""

TEST_WINDOW_CAPTION_SQL = f"""
SELECT min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS n_rows,
       'Forecasting from ' || strftime(min(date), '%Y-%m-%d') || ' to ' ||
       strftime(max(date), '%Y-%m-%d') AS caption
FROM ({CALENDAR_TIME_SPLIT_SQL}) WHERE role = 'testing'
"""


def build_panel_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily panel, materialised once: splits read it twice (cutoff, then rows)."""
    return cut_lineage(build_daily_panel(spark, data_dir))


def build_calendar_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.calendar_split(build_panel_checkpoint(spark, data_dir))


def calendar_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel with a 12-calendar-month holdout, one cutoff for all warehouses."""
    return build_calendar_split(spark, data_dir)


def observed_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel holding out as many distinct days as its first 12 months contain."""
    return split.observed_split(build_panel_checkpoint(spark, data_dir))


def rolling_origin_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four cumulative yearly backtest splits of the daily panel."""
    plan = split.rolling_origin(build_panel_checkpoint(spark, data_dir), slices=4)
    return plan.select("slice_id", "warehouse", "date", "daily_demand", "role")


def test_window_caption(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last holdout day and the caption printed above the accuracy table."""
    testing = split.testing_rows(build_calendar_split(spark, data_dir))
    agg = testing.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                      F.count(F.lit(1)).alias("n_rows"))
    return agg.withColumn("caption", F.format_string(
        "Forecasting from %s to %s", F.date_format("first_date", "yyyy-MM-dd"),
        F.date_format("last_date", "yyyy-MM-dd")))
