"""Baseline workflow and holdout evaluation jobs.

The weekday-mean baseline makes the whole forecasting workflow checkable
against SQL before any learned model exists: split, predict, calibrate,
stack into a forecast table, attach actuals, flag tolerances, report, find
error outliers and drift, refit and forecast ahead. The same evaluation
operators accept any model's predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.errors import WAREHOUSE_DISPLAY_NAMES, percent_error
from demandcast.models.baseline import MODEL_DESC, WeekdayMeanForecaster
from demandcast.operators import evaluate, forecast, frames, split
from demandcast.plans.panels import (DAILY_DEMAND_PANEL_SQL, PRODUCT_DAILY_PANEL_SQL, PRODUCT_SERIES,
                                     WAREHOUSE, build_product_panel)
from demandcast.plans.splits import (CALENDAR_TIME_SPLIT_SQL, build_calendar_split,
                                     build_panel_checkpoint)
from demandcast.session import cut_lineage

BASELINE_WEEKDAY_FORECAST_SQL = f"""
WITH s AS ({CALENDAR_TIME_SPLIT_SQL}),
tr AS (SELECT * FROM s WHERE role = 'training'),
wm AS (SELECT warehouse, dayofweek(date) AS wd, avg(daily_demand) AS m FROM tr GROUP BY ALL),
om AS (SELECT warehouse, avg(daily_demand) AS m FROM tr GROUP BY ALL)
SELECT t.warehouse, t.date, coalesce(wm.m, om.m) AS predicted, t.daily_demand AS observed
FROM (SELECT * FROM s WHERE role = 'testing') t
LEFT JOIN wm ON t.warehouse = wm.warehouse AND dayofweek(t.date) = wm.wd
LEFT JOIN om ON t.warehouse = om.warehouse
"""

BASELINE_CALIBRATION_SQL = f"""
SELECT 1::INTEGER AS model_id, '{MODEL_DESC}' AS model_desc, warehouse, date,
       observed AS actual, predicted AS prediction, observed - predicted AS residual
FROM ({BASELINE_WEEKDAY_FORECAST_SQL})
"""

BASELINE_FORECAST_TABLE_SQL = f"""
WITH c AS ({BASELINE_CALIBRATION_SQL}),
s AS (SELECT sqrt(avg(residual * residual)) AS s FROM c WHERE residual IS NOT NULL)
SELECT NULL::INTEGER AS model_id, 'ACTUAL' AS model_desc, 'actual' AS key, warehouse, date,
       daily_demand AS value, NULL::DOUBLE AS conf_lo, NULL::DOUBLE AS conf_hi
FROM ({DAILY_DEMAND_PANEL_SQL})
UNION ALL
SELECT 1, '{MODEL_DESC}', 'prediction', warehouse, date, prediction,
       prediction - 1.959964 * s.s, prediction + 1.959964 * s.s
FROM c, s WHERE prediction IS NOT NULL
"""

BASELINE_ACCURACY_METRICS_SQL = f"""
WITH f AS (SELECT warehouse, observed AS a, predicted AS p FROM ({BASELINE_WEEKDAY_FORECAST_SQL})
           WHERE predicted IS NOT NULL AND observed IS NOT NULL)
SELECT warehouse, count(*)::BIGINT AS n, avg(abs(a - p)) AS mae, avg((a - p) * (a - p)) AS mse,
       sqrt(avg((a - p) * (a - p))) AS rmse,
       avg(CASE WHEN a <> 0 THEN 100 * abs(a - p) / abs(a) END) AS mape,
       avg(CASE WHEN a <> 0 AND p <> 0 THEN 200 * abs(a - p) / (abs(a) + abs(p)) END) AS smape,
       CASE WHEN var_pop(a) > 0 AND var_pop(p) > 0 THEN power(corr(a, p), 2) END AS rsq
FROM f GROUP BY ROLLUP (warehouse)
"""

BASELINE_FUTURE_FORECAST_SQL = f"""
WITH p AS ({DAILY_DEMAND_PANEL_SQL}),
wm AS (SELECT warehouse, dayofweek(date) AS wd, avg(daily_demand) AS m FROM p GROUP BY ALL),
om AS (SELECT warehouse, avg(daily_demand) AS m FROM p GROUP BY ALL),
b AS (SELECT warehouse, max(date) AS l FROM p GROUP BY warehouse),
fut AS (SELECT warehouse, CAST(unnest(generate_series(l + INTERVAL 1 DAY, l + INTERVAL 6 MONTH,
                                                      INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT NULL::INTEGER AS model_id, 'ACTUAL' AS model_desc, 'actual' AS key, warehouse, date,
       daily_demand AS value, NULL::DOUBLE AS conf_lo, NULL::DOUBLE AS conf_hi FROM p
UNION ALL
SELECT 1, '{MODEL_DESC}', 'prediction', f.warehouse, f.date, coalesce(wm.m, om.m), NULL, NULL
FROM fut f LEFT JOIN wm ON f.warehouse = wm.warehouse AND dayofweek(f.date) = wm.wd
LEFT JOIN om ON f.warehouse = om.warehouse
"""

HOLDOUT_TOLERANCE_FLAGS_SQL = f"""
WITH pr AS (SELECT * FROM ({BASELINE_FORECAST_TABLE_SQL}) WHERE key = 'prediction'),
j AS (SELECT pr.date, pr.warehouse, pr.value AS predicted, p.daily_demand AS observed
      FROM pr LEFT JOIN ({DAILY_DEMAND_PANEL_SQL}) p ON pr.warehouse = p.warehouse AND pr.date = p.date),
d AS (SELECT *, CASE WHEN observed <> 0 AND predicted IS NOT NULL
                     THEN round_even((observed - predicted) / observed * 100 * 100, 0) / 100 END AS diff
      FROM j)
SELECT date, warehouse, predicted, observed, diff,
       CASE WHEN diff BETWEEN -5 AND 5 THEN 'Passed' WHEN diff IS NOT NULL THEN 'Failed' END AS "check"
FROM d
"""

TOLERANCE_REPORT_SQL = f"""
WITH f AS ({HOLDOUT_TOLERANCE_FLAGS_SQL}),
c AS (SELECT warehouse, "check", count(*)::BIGINT AS n FROM f GROUP BY ALL)
SELECT warehouse, "check", n,
       round_even(n / (SELECT count(*) FROM f) * 1000, 0) / 1000 AS per,
       round_even(n / sum(n) OVER (PARTITION BY warehouse) * 1000, 0) / 1000 AS within_share
FROM c
"""

ERROR_QUARTILES_SQL = f"""
SELECT warehouse, count(*)::BIGINT AS n, quantile_cont(diff, 0.25) AS q1, quantile_cont(diff, 0.75) AS q3,
       quantile_cont(diff, 0.75) - quantile_cont(diff, 0.25) AS iqr,
       quantile_cont(diff, 0.25) - 1.5 * (quantile_cont(diff, 0.75) - quantile_cont(diff, 0.25)) AS lower,
       quantile_cont(diff, 0.75) + 1.5 * (quantile_cont(diff, 0.75) - quantile_cont(diff, 0.25)) AS upper
FROM ({HOLDOUT_TOLERANCE_FLAGS_SQL}) WHERE diff IS NOT NULL GROUP BY warehouse
"""

IQR_FILTERED_ERRORS_SQL = f"""
SELECT f.date,
       CASE f.warehouse WHEN 'Whse_A' THEN 'Warehouse A' WHEN 'Whse_C' THEN 'Warehouse C'
                        WHEN 'Whse_J' THEN 'Warehouse J' WHEN 'Whse_S' THEN 'Warehouse S'
                        ELSE f.warehouse END AS warehouse,
       f.predicted, f.observed, f.diff, f."check"
FROM ({HOLDOUT_TOLERANCE_FLAGS_SQL}) f JOIN ({ERROR_QUARTILES_SQL}) q ON f.warehouse = q.warehouse
WHERE f.diff BETWEEN q.lower AND q.upper
"""

ERROR_TREND_LINES_SQL = f"""
WITH e AS (SELECT warehouse, CAST(date - DATE '1970-01-01' AS DOUBLE) AS t, diff AS y
           FROM ({IQR_FILTERED_ERRORS_SQL}))
SELECT warehouse, count(*)::BIGINT AS n,
       CASE WHEN var_pop(t) > 0 THEN regr_slope(y, t) END AS slope,
       CASE WHEN var_pop(t) > 0 THEN regr_intercept(y, t) END AS intercept,
       CASE WHEN var_pop(t) > 0 AND var_pop(y) > 0 THEN power(corr(t, y), 2) END AS r2
FROM e GROUP BY warehouse
"""

ERROR_DIAGNOSTICS_SQL = f"""
SELECT e.date, e.warehouse, e.diff,
       l.intercept + l.slope * CAST(e.date - DATE '1970-01-01' AS DOUBLE) AS fitted,
       e.diff > 0 AS above_zero
FROM ({IQR_FILTERED_ERRORS_SQL}) e JOIN ({ERROR_TREND_LINES_SQL}) l ON e.warehouse = l.warehouse
"""

FORECAST_COMPARISON_SQL = f"""
SELECT warehouse, date,
       max(CASE WHEN key = 'actual' THEN value END) AS actual,
       max(CASE WHEN key = 'prediction' THEN value END) AS predicted,
       max(CASE WHEN key = 'prediction' THEN conf_lo END) AS conf_lo,
       max(CASE WHEN key = 'prediction' THEN conf_hi END) AS conf_hi
FROM ({BASELINE_FORECAST_TABLE_SQL}) GROUP BY warehouse, date
"""

PREVIEW_HEAD_SQL = f"""
SELECT date, warehouse, predicted FROM ({BASELINE_WEEKDAY_FORECAST_SQL})
ORDER BY date, warehouse LIMIT 6
"""

PRODUCT_BASELINE_ACCURACY_SQL = f"""
WITH p AS ({PRODUCT_DAILY_PANEL_SQL}),
c AS (SELECT CAST(max(date) - INTERVAL 12 MONTH AS DATE) AS cutoff FROM p),
tr AS (SELECT p.* FROM p, c WHERE p.date <= c.cutoff),
te AS (SELECT p.* FROM p, c WHERE p.date > c.cutoff),
wm AS (SELECT warehouse, product_code, dayofweek(date) AS wd, avg(daily_demand) AS m FROM tr GROUP BY ALL),
om AS (SELECT warehouse, product_code, avg(daily_demand) AS m FROM tr GROUP BY ALL),
f AS (SELECT te.warehouse, te.product_code, te.daily_demand AS a, coalesce(wm.m, om.m) AS p
      FROM te LEFT JOIN wm ON te.warehouse = wm.warehouse AND te.product_code = wm.product_code
                          AND dayofweek(te.date) = wm.wd
      LEFT JOIN om ON te.warehouse = om.warehouse AND te.product_code = om.product_code),
d AS (SELECT *, CASE WHEN a <> 0 AND p IS NOT NULL
                     THEN round_even((a - p) / a * 100 * 100, 0) / 100 END AS diff FROM f)
SELECT warehouse, product_code, count(*)::BIGINT AS n_test, count(p)::BIGINT AS n_predicted,
       avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
       count(CASE WHEN diff BETWEEN -5 AND 5 THEN 1 END)::BIGINT AS n_passed
FROM d GROUP BY warehouse, product_code
"""

PRODUCT_FUTURE_BASELINE_FORECAST_SQL = f"""
WITH p AS ({PRODUCT_DAILY_PANEL_SQL}),
wm AS (SELECT warehouse, product_code, dayofweek(date) AS wd, avg(daily_demand) AS m FROM p GROUP BY ALL),
om AS (SELECT warehouse, product_code, avg(daily_demand) AS m FROM p GROUP BY ALL),
b AS (SELECT warehouse, product_code, max(date) AS l FROM p GROUP BY ALL),
fut AS (SELECT warehouse, product_code,
               CAST(unnest(generate_series(l + INTERVAL 1 DAY, l + INTERVAL 6 MONTH, INTERVAL 1 DAY)) AS DATE)
                 AS date FROM b)
SELECT f.warehouse, f.product_code, f.date, coalesce(wm.m, om.m) AS predicted
FROM fut f
LEFT JOIN wm ON f.warehouse = wm.warehouse AND f.product_code = wm.product_code
            AND dayofweek(f.date) = wm.wd
LEFT JOIN om ON f.warehouse = om.warehouse AND f.product_code = om.product_code
"""


def weekday_holdout(split_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Baseline predictions for every testing row, with its observed value."""
    model = WeekdayMeanForecaster(keys).fit(split.training_rows(split_rows))
    testing = split.testing_rows(split_rows).select(*keys, "date", "daily_demand")
    return (model.transform(testing)
            .select(*keys, "date", "predicted", F.col("daily_demand").alias("observed")))


def build_baseline_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_holdout(build_calendar_split(spark, data_dir), WAREHOUSE)


def baseline_weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout day predicted by its warehouse's training mean for that weekday."""
    return build_baseline_holdout(spark, data_dir)


def build_baseline_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.calibrate(build_baseline_holdout(spark, data_dir), WAREHOUSE, "date", 1, MODEL_DESC)


def baseline_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout actuals, baseline predictions and residuals."""
    return build_baseline_calibration(spark, data_dir)


def build_baseline_forecast_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    panel = build_panel_checkpoint(spark, data_dir)
    rows = split.calendar_split(panel)
    calibration = forecast.calibrate(weekday_holdout(rows, WAREHOUSE), WAREHOUSE, "date", 1, MODEL_DESC)
    return forecast.forecast_table(panel, calibration, WAREHOUSE), panel


def baseline_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and calibrated holdout predictions with 95% bounds, in one long table."""
    return build_baseline_forecast_table(spark, data_dir)[0]


def baseline_accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the baseline per warehouse and overall."""
    return evaluate.accuracy_metrics(build_baseline_holdout(spark, data_dir), WAREHOUSE)


def baseline_future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline refitted on every panel row, forecasting six months past each warehouse."""
    panel = build_panel_checkpoint(spark, data_dir)
    model = WeekdayMeanForecaster(WAREHOUSE).fit(panel)
    future = model.transform(frames.future_months(panel, WAREHOUSE, "date", 6))
    return forecast.actual_rows(panel, WAREHOUSE, "date", "daily_demand").unionByName(
        forecast.future_prediction_rows(future, WAREHOUSE, "date", 1, MODEL_DESC))


def build_tolerance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    table, panel = build_baseline_forecast_table(spark, data_dir)
    preds = table.where(F.col("key") == "prediction").select(
        *WAREHOUSE, "date", F.col("value").alias("predicted"))
    return evaluate.tolerance_flags(preds, panel, WAREHOUSE)


def holdout_tolerance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions with actuals attached, signed percent error and Passed/Failed flag."""
    return build_tolerance_flags(spark, data_dir)


def tolerance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed holdout forecasts per warehouse, with overall and within-warehouse shares."""
    flags = cut_lineage(build_tolerance_flags(spark, data_dir))
    return evaluate.tolerance_report(flags, WAREHOUSE)


def build_error_quartiles(flags: DataFrame) -> DataFrame:
    return evaluate.error_quartiles(flags, WAREHOUSE)


def error_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR and outlier limits of the holdout percent errors per warehouse."""
    return build_error_quartiles(build_tolerance_flags(spark, data_dir))


def build_filtered_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = cut_lineage(build_tolerance_flags(spark, data_dir))
    kept = evaluate.iqr_filter(flags, build_error_quartiles(flags), WAREHOUSE)
    return evaluate.relabel(kept, "warehouse", WAREHOUSE_DISPLAY_NAMES)


def iqr_filtered_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors without per-warehouse outliers, with display names."""
    return build_filtered_errors(spark, data_dir)


def error_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares drift of the percent error over time per warehouse."""
    return evaluate.error_trend(build_filtered_errors(spark, data_dir), WAREHOUSE)


def error_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filtered error with its warehouse's fitted trend value."""
    errors = cut_lineage(build_filtered_errors(spark, data_dir))
    lines = evaluate.error_trend(errors, WAREHOUSE)
    t = F.unix_date(F.col("date")).cast("double")
    return (errors.join(lines, WAREHOUSE, "left")
            .select("date", "warehouse", "diff",
                    (F.col("intercept") + F.col("slope") * t).alias("fitted"),
                    (F.col("diff") > 0).alias("above_zero")))


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted demand side by side per warehouse and day."""
    return forecast.side_by_side(build_baseline_forecast_table(spark, data_dir)[0], WAREHOUSE)


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six holdout predictions by date, then warehouse."""
    return (build_baseline_holdout(spark, data_dir)
            .orderBy("date", "warehouse").limit(6).select("date", "warehouse", "predicted"))


def product_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the weekday baseline for every warehouse-and-product series."""
    rows = split.calendar_split(cut_lineage(build_product_panel(spark, data_dir)))
    scored = weekday_holdout(rows, PRODUCT_SERIES)
    diff = percent_error(F.col("observed"), F.col("predicted"))
    err = F.abs(F.col("observed") - F.col("predicted"))
    return (scored.withColumn("_diff", diff).groupBy(*PRODUCT_SERIES).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("predicted").alias("n_predicted"),
        F.avg(err).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(F.when(F.col("_diff").between(-5, 5), 1)).alias("n_passed")))


def product_future_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month weekday-mean forecast for every warehouse-and-product series."""
    panel = cut_lineage(build_product_panel(spark, data_dir))
    model = WeekdayMeanForecaster(PRODUCT_SERIES).fit(panel)
    return model.transform(frames.future_months(panel, PRODUCT_SERIES, "date", 6)).select(
        *PRODUCT_SERIES, "date", "predicted")
