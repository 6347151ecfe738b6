"""Future frames: the time stamps each series should be forecast for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def future_months(panel: DataFrame, keys: list[str], time: str = "date", months: int = 6,
                  step_days: int = 1) -> DataFrame:
    """Days from each series' own last day + ``step_days`` to last + ``months`` calendar months.

    A day missing in the target month falls back to the month's last day
    (2016-08-31 + 6 months is 2017-02-28). One small aggregate per series,
    then a generator; no join. ``infer_step_days`` gives the panel's typical
    step when it is not daily.
    """
    last = panel.groupBy(*keys).agg(F.max(time).alias("_last"))
    start = F.date_add("_last", step_days)
    stop = F.add_months("_last", months)
    seq = F.when(stop >= start, F.sequence(start, stop, F.expr(f"INTERVAL {step_days} DAY")))
    return last.select(*keys, F.explode(seq).alias(time))


def future_steps(panel: DataFrame, keys: list[str], time: str, step: str,
                 horizon: str) -> DataFrame:
    """Stamps ``last + step``, ``last + 2 step`` ... up to ``last + horizon`` per series."""
    last = panel.groupBy(*keys).agg(F.max(time).alias("_last"))
    start = F.col("_last") + F.expr(f"INTERVAL {step}")
    stop = F.col("_last") + F.expr(f"INTERVAL {horizon}")
    return last.select(*keys, F.explode(
        F.sequence(start, stop, F.expr(f"INTERVAL {step}"))).alias(time))


def future_days(panel: DataFrame, keys: list[str], time: str = "date",
                horizon_days: int = 182) -> DataFrame:
    """A fixed number of future days per series, starting the day after its last day."""
    last = panel.groupBy(*keys).agg(F.max(time).alias("_last"))
    return last.select(*keys, F.explode(F.sequence(
        F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias(time))


def infer_step_days(panel: DataFrame, time: str = "date") -> int | None:
    """Median gap in days between consecutive distinct times of the panel (a scalar).

    Only the distinct times are ranked (one row per step of the calendar), so
    the window below holds at most one row per day. None for fewer than two
    distinct times.
    """
    times = panel.select(F.to_date(time).alias("_t")).distinct()
    # One row per distinct day: a single ordered window over them is bounded.
    gaps = times.select(F.datediff("_t", F.lag("_t").over(Window.orderBy("_t"))).alias("_gap"))
    median = gaps.agg(F.percentile("_gap", 0.5)).first()[0]
    return None if median is None else max(1, int(round(median)))
