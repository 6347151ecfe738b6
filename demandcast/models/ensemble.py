"""Combining the forecasts of several models per series and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_forecasts(long: DataFrame, keys: list[str], time: str = "date",
                      member: str = "member", value: str = "predicted",
                      weights: dict[str, float] | None = None) -> DataFrame:
    """Mean, median and optionally weighted mean of the members' non-null predictions.

    ``long`` has one row per member, series and time. Each group holds at
    most one value per member, so the exact median stays small. With
    ``weights`` (member -> weight) a ``weighted_value`` column is added,
    normalised over the members that predict.
    """
    p = F.col(value).cast("double")
    aggs = [F.count(F.lit(1)).cast("int").alias("n_members"),
            F.avg(p).alias("mean_value"), F.median(p).alias("median_value")]
    if weights:
        w = None
        for name, weight in weights.items():
            cond = F.col(member) == F.lit(name)
            w = F.when(cond, F.lit(float(weight))) if w is None else w.when(cond, F.lit(float(weight)))
        w = w.otherwise(F.lit(0.0))
        aggs.append(F.try_divide(F.sum(p * w), F.sum(w)).alias("weighted_value"))
    return long.where(p.isNotNull()).groupBy(*keys, time).agg(*aggs)
