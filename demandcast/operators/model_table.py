"""A table of models of any kind, behind one interface: fit on some rows, predict others.

A forecaster is a function ``(training, wanted) -> predictions``. ``training`` has the series
keys, the time, the target and any features; ``wanted`` has the same columns, but its targets must
not be used. The result has keys, time and ``predicted``; rows may be missing. Fitting it again on
more rows is another call, so pooled MLlib models, per-series models and a caller's own function
all enter the same calibration, refit and forecast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.forecast import ACTUAL_DESC, Z_95
from demandcast.operators.split import TESTING, TRAINING
from demandcast.session import cut_lineage

Forecaster = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass
class ModelEntry:
    model_id: int
    description: str
    forecast: Forecaster


def predictions(entry: ModelEntry, training: DataFrame, wanted: DataFrame, keys: list[str], time: str) -> DataFrame:
    """Every wanted row with all its columns and the entry's ``predicted`` (null where it has none)."""
    found = entry.forecast(training, wanted).select(*keys, time, F.col("predicted").cast("double").alias("predicted"))
    return wanted.join(found, [*keys, time], "left")


def model_table_forecast(rows: DataFrame, entries: list[ModelEntry], keys: list[str], time: str = "date",
                         target: str = "daily_demand", z: float = Z_95) -> DataFrame:
    """Actual values, holdout predictions with bounds and refitted future predictions of all models.

    ``rows`` is a stored table with ``role`` (training, testing or future), the
    keys, time, target and features; all its columns are kept. Holdout rows are
    predicted from the training rows, future ones from training and testing
    rows together. Bounds are ``value -/+ z`` times the root mean squared
    residual of the model on the holdout rows. No model's rows depend on another's.
    """
    role = F.col("role")
    training, testing, future = (rows.where(role == name) for name in (TRAINING, TESTING, "future"))
    known = rows.where(role.isin(TRAINING, TESTING))

    def stacked(part: DataFrame, model_id, description: str, key: str, value: str, reach) -> DataFrame:
        return part.select(F.lit(model_id).cast("int").alias("model_id"), F.lit(description).alias("model_desc"),
                           F.lit(key).alias("key"), F.col(value).cast("double").alias("value"),
                           (F.col(value) - reach).cast("double").alias("conf_lo"),
                           (F.col(value) + reach).cast("double").alias("conf_hi"), *rows.columns)

    unbounded = F.lit(None).cast("double")
    out = stacked(known, None, ACTUAL_DESC, "actual", target, unbounded)
    for entry in entries:
        scored = cut_lineage(predictions(entry, training, testing, keys, time))
        residual = F.col(target) - F.col("predicted")
        spread = scored.agg(F.sqrt(F.avg(residual * residual))).first()[0]
        reach = unbounded if spread is None else F.lit(z * spread)
        out = out.unionByName(stacked(scored, entry.model_id, entry.description, "prediction", "predicted", reach))
        ahead = cut_lineage(predictions(entry, known, future, keys, time))
        out = out.unionByName(stacked(ahead, entry.model_id, entry.description, "prediction", "predicted", unbounded))
    return out
