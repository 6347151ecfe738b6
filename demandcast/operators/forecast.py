"""Model tables, calibration and long forecast tables.

A forecast table stacks history rows (``key = 'actual'``) and prediction
rows (``key = 'prediction'``) with the series keys and time on both, so it
can be charted or compared per series. Prediction bounds come from the
calibration residuals of each model, pooled over series or taken per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTUAL_DESC = "ACTUAL"
Z_95 = 1.959964


def calibrate(predictions: DataFrame, keys: list[str], time: str, model_id: int,
              model_desc: str, actual: str = "observed", predicted: str = "predicted") -> DataFrame:
    """Held-out actuals, predictions and residuals (actual - prediction) of one model."""
    a = F.col(actual).cast("double")
    p = F.col(predicted).cast("double")
    return predictions.select(
        F.lit(model_id).cast("int").alias("model_id"), F.lit(model_desc).alias("model_desc"),
        *keys, time, a.alias("actual"), p.alias("prediction"), (a - p).alias("residual"))


def residual_scale(calibration: DataFrame, series_keys: list[str] | None = None) -> DataFrame:
    """Root mean squared residual per model, pooled over series or per series."""
    r = F.col("residual")
    return (calibration.where(r.isNotNull())
            .groupBy("model_id", *(series_keys or [])).agg(F.sqrt(F.avg(r * r)).alias("_scale")))


def actual_rows(panel: DataFrame, keys: list[str], time: str, target: str) -> DataFrame:
    return panel.select(
        F.lit(None).cast("int").alias("model_id"), F.lit(ACTUAL_DESC).alias("model_desc"),
        F.lit("actual").alias("key"), *keys, time,
        F.col(target).cast("double").alias("value"),
        F.lit(None).cast("double").alias("conf_lo"), F.lit(None).cast("double").alias("conf_hi"))


def prediction_rows(calibration: DataFrame, keys: list[str], time: str,
                    z: float | None = Z_95, per_series: bool = False) -> DataFrame:
    """Prediction rows with bounds ``value -/+ z * scale``; ``z=None`` leaves bounds null.

    The scale is pooled over series (one row per model, a size bounded by the
    model count, so it is broadcast) or, with ``per_series``, taken per model
    and series (joined without a broadcast hint, as it grows with the series).
    """
    preds = calibration.where(F.col("prediction").isNotNull())
    if z is None:
        lo = hi = F.lit(None).cast("double")
    elif per_series:
        preds = preds.join(residual_scale(calibration, keys), ["model_id", *keys], "left")
    else:
        preds = preds.join(F.broadcast(residual_scale(calibration)), "model_id", "left")
    if z is not None:
        lo = F.col("prediction") - F.lit(z) * F.col("_scale")
        hi = F.col("prediction") + F.lit(z) * F.col("_scale")
    return preds.select(
        F.col("model_id").cast("int"), "model_desc", F.lit("prediction").alias("key"), *keys, time,
        F.col("prediction").cast("double").alias("value"), lo.alias("conf_lo"), hi.alias("conf_hi"))


def forecast_table(history: DataFrame, calibration: DataFrame, keys: list[str],
                   time: str = "date", target: str = "daily_demand",
                   z: float | None = Z_95, per_series: bool = False) -> DataFrame:
    """History and predictions stacked into one long table (``unionByName``)."""
    return actual_rows(history, keys, time, target).unionByName(
        prediction_rows(calibration, keys, time, z, per_series))


def future_prediction_rows(future: DataFrame, keys: list[str], time: str, model_id: int,
                           model_desc: str, predicted: str = "predicted") -> DataFrame:
    """Prediction rows of an uncalibrated (refitted) model: bounds are null."""
    return future.select(
        F.lit(model_id).cast("int").alias("model_id"), F.lit(model_desc).alias("model_desc"),
        F.lit("prediction").alias("key"), *keys, time,
        F.col(predicted).cast("double").alias("value"),
        F.lit(None).cast(T.DoubleType()).alias("conf_lo"),
        F.lit(None).cast(T.DoubleType()).alias("conf_hi"))


def side_by_side(table: DataFrame, keys: list[str], time: str = "date") -> DataFrame:
    """Actual and predicted values per series and time, by conditional aggregation."""
    is_actual = F.col("key") == "actual"
    is_pred = F.col("key") == "prediction"
    return table.groupBy(*keys, time).agg(
        F.max(F.when(is_actual, F.col("value"))).alias("actual"),
        F.max(F.when(is_pred, F.col("value"))).alias("predicted"),
        F.max(F.when(is_pred, F.col("conf_lo"))).alias("conf_lo"),
        F.max(F.when(is_pred, F.col("conf_hi"))).alias("conf_hi"))
