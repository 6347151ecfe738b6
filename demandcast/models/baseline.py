"""The weekday-mean baseline: a deterministic model for checking whole workflows.

A series is predicted on a day by the mean of its training values on the same
weekday (Sunday = 1 to Saturday = 7), falling back to the mean of all its
training values, or null for a series without training rows. Fitting is one
aggregate producing one row per series (eight means); scoring is one equi
join on the series keys, so the cost grows with the number of series, and a
hot series costs no more than a quiet one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_DESC = "BASELINE WEEKDAY MEAN"


@dataclass
class WeekdayMeanModel:
    keys: list[str]
    time: str
    means: DataFrame

    def transform(self, rows: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add ``output_col`` to ``rows`` (which need the keys and the time column)."""
        joined = rows.join(self.means, self.keys, "left")
        weekday = F.dayofweek(F.col(self.time))
        pick = F.element_at(F.col("_weekday_means"), weekday)
        return (joined.withColumn(output_col, F.coalesce(pick, F.col("_overall_mean")))
                .drop("_weekday_means", "_overall_mean"))


@dataclass
class WeekdayMeanForecaster:
    keys: list[str]
    time: str = "date"
    target: str = "daily_demand"

    def fit(self, training: DataFrame) -> WeekdayMeanModel:
        y = F.col(self.target).cast("double")
        weekday = F.dayofweek(F.col(self.time))
        means = training.groupBy(*self.keys).agg(
            F.array(*[F.avg(F.when(weekday == d, y)) for d in range(1, 8)]).alias("_weekday_means"),
            F.avg(y).alias("_overall_mean"))
        return WeekdayMeanModel(self.keys, self.time, means)
