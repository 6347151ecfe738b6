"""Panel jobs: daily, product, weekly, monthly and sub-daily series and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import cleaning, frames, panel
from demandcast.plans.quality import CHECKED_LINES_SQL
from demandcast.session import new_output_dir, write_table
from demandcast.sources.tables import lineitem_order_lines, read_events, read_order_lines

WAREHOUSE = ["warehouse"]
PRODUCT_SERIES = ["warehouse", "product_code"]

DAILY_DEMAND_PANEL_SQL = f"""
SELECT warehouse, _d AS date, round_even(sum(_q), 0) AS daily_demand
FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL GROUP BY warehouse, _d
"""

PRODUCT_DAILY_PANEL_SQL = f"""
SELECT warehouse, product_code, _d AS date, round_even(sum(_q), 0) AS daily_demand
FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL GROUP BY warehouse, product_code, _d
"""

LINEITEM_DAILY_DEMAND_SQL = r"""
WITH lines AS (
  SELECT r.r_name AS warehouse, CAST(l.l_shipdate AS DATE) AS d,
         CASE WHEN l.l_returnflag = 'R' THEN -l.l_quantity ELSE l.l_quantity END AS q
  FROM lineitem l JOIN supplier s ON l.l_suppkey = s.s_suppkey
  JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
)
SELECT warehouse, d AS date, round_even(sum(q), 0) AS daily_demand FROM lines
WHERE d >= DATE '1996-01-01' AND d < DATE '2001-01-01' AND q > 0 GROUP BY warehouse, d
"""

CATEGORY_WEEKLY_DEMAND_SQL = f"""
SELECT product_category, CAST(date_trunc('week', _d) AS DATE) AS week_start,
       round_even(sum(_q), 0) AS weekly_demand, count(*)::BIGINT AS n_lines
FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL GROUP BY ALL
"""

WAREHOUSE_MONTHLY_DEMAND_SQL = f"""
SELECT warehouse, CAST(date_trunc('month', date) AS DATE) AS month_start,
       sum(daily_demand) AS monthly_demand, count(*)::BIGINT AS active_days
FROM ({DAILY_DEMAND_PANEL_SQL}) GROUP BY ALL
"""

GAP_FILLED_DAILY_PANEL_SQL = f"""
WITH p AS ({DAILY_DEMAND_PANEL_SQL}),
b AS (SELECT warehouse, min(date) AS f, max(date) AS l FROM p GROUP BY warehouse),
g AS (SELECT warehouse, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT g.warehouse, g.date, coalesce(p.daily_demand, 0.0) AS daily_demand,
       p.daily_demand IS NULL AS filled
FROM g LEFT JOIN p ON g.warehouse = p.warehouse AND g.date = p.date
"""

SERIES_GAP_PROFILE_SQL = f"""
WITH p AS ({DAILY_DEMAND_PANEL_SQL}),
g AS (SELECT warehouse, date,
             datediff('day', lag(date) OVER (PARTITION BY warehouse ORDER BY date), date) AS gap
      FROM p)
SELECT warehouse, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS n_rows,
       CAST(datediff('day', min(date), max(date)) + 1 AS INTEGER) AS span_days,
       CAST(datediff('day', min(date), max(date)) + 1 - count(*) AS INTEGER) AS missing_days,
       quantile_cont(gap, 0.5) AS median_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY warehouse
"""

SERIES_PROFILE_SQL = f"""
SELECT warehouse, count(*)::BIGINT AS n_rows, sum(daily_demand) AS total_demand,
       avg(daily_demand) AS mean_demand, stddev_samp(daily_demand) AS sd_demand,
       min(daily_demand) AS min_demand, max(daily_demand) AS max_demand,
       arg_min(date, struct_pack(n := -daily_demand, d := date)) AS peak_date,
       min(date) AS first_date, max(date) AS last_date
FROM ({DAILY_DEMAND_PANEL_SQL}) GROUP BY warehouse
"""

EVENTS_SUBDAILY_RESAMPLE_SQL = r"""
SELECT event_type,
       make_timestamp(CAST(floor(epoch_us(ts) / 2700000000) * 2700000000 AS BIGINT)) AS bucket_start,
       coalesce(sum(value), 0.0) AS total_value, count(*)::BIGINT AS n_events
FROM events GROUP BY ALL
"""

FUTURE_FRAME_SIX_MONTHS_SQL = f"""
WITH b AS (SELECT warehouse, max(date) AS l FROM ({DAILY_DEMAND_PANEL_SQL}) GROUP BY warehouse)
SELECT warehouse, CAST(unnest(generate_series(l + INTERVAL 1 DAY, l + INTERVAL 6 MONTH,
                                              INTERVAL 1 DAY)) AS DATE) AS date
FROM b
"""

EVENTS_FUTURE_FRAME_SQL = f"""
WITH b AS (SELECT event_type, max(bucket_start) AS l FROM ({EVENTS_SUBDAILY_RESAMPLE_SQL}) GROUP BY ALL)
SELECT event_type, unnest(generate_series(l + INTERVAL 45 MINUTE, l + INTERVAL 24 HOUR,
                                          INTERVAL 45 MINUTE)) AS bucket_start
FROM b
"""


def build_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse daily demand panel as a lazy plan over ``demand_lines``."""
    clean = cleaning.valid_lines(read_order_lines(spark, data_dir))
    return panel.daily_panel(clean, WAREHOUSE)


def build_product_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse-and-product daily demand panel as a lazy plan."""
    clean = cleaning.valid_lines(read_order_lines(spark, data_dir))
    return panel.daily_panel(clean, PRODUCT_SERIES)


def daily_demand_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the warehouse daily demand panel and keep it as a Parquet table."""
    return write_table(build_daily_panel(spark, data_dir), new_output_dir(spark, "daily_panel", out_dir))


def lineitem_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand of five regional warehouses from line items, 1996 to 2000."""
    lines = lineitem_order_lines(spark, data_dir)
    return panel.daily_panel(cleaning.valid_lines(lines, 1996, 2000), WAREHOUSE)


def product_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per warehouse and product code."""
    return build_product_panel(spark, data_dir)


def category_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-started) demand per product category."""
    clean = cleaning.valid_lines(read_order_lines(spark, data_dir))
    return panel.weekly_totals(clean, ["product_category"])


def warehouse_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand and active days per warehouse."""
    return panel.monthly_totals(build_daily_panel(spark, data_dir), WAREHOUSE)


def gap_filled_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse's panel on a regular daily grid, missing days filled with zero."""
    return panel.gap_fill(build_daily_panel(spark, data_dir), WAREHOUSE)


def series_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and typical step of each warehouse series."""
    return panel.gap_profile(build_daily_panel(spark, data_dir), WAREHOUSE)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, volatility and peak of each warehouse series."""
    return panel.series_profile(build_daily_panel(spark, data_dir), WAREHOUSE)


def approx_daily_demand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of daily demand per product series."""
    return panel.approx_quartiles(build_product_panel(spark, data_dir), PRODUCT_SERIES)


def build_event_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_events(spark, data_dir)
    return panel.resample_fixed(events, ["event_type"], "ts", "value", 45 * 60)


def events_subdaily_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event values resampled to 45-minute buckets per event type."""
    return build_event_buckets(spark, data_dir)


def events_future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future 45-minute stamps, one day past each event series' last bucket."""
    return frames.future_steps(build_event_buckets(spark, data_dir), ["event_type"],
                               "bucket_start", "45 minutes", "24 hours")


def future_frame_six_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future days per warehouse: from the day after its last day to six months later."""
    return frames.future_months(build_daily_panel(spark, data_dir), WAREHOUSE, "date", 6)

