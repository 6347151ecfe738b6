"""Time splits of a panel: one holdout cutoff for all series, and rolling origins.

A split never depends on target values. The cutoff is one scalar per split,
computed by a single aggregate and used as a literal, so the role is a
narrow projection and a date filter on it can reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING = "training"
TESTING = "testing"


def _add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic with month-end fallback (2016-02-29 - 12 months = 2015-02-28)."""
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(d.day, day))
        except ValueError:
            continue
    raise ValueError(f"cannot shift {d} by {months} months")


def last_time(panel: DataFrame, time: str = "date"):
    """Largest time over all series (a single scalar)."""
    return panel.agg(F.max(time)).first()[0]


def first_time(panel: DataFrame, time: str = "date"):
    return panel.agg(F.min(time)).first()[0]


def calendar_cutoff(panel: DataFrame, time: str = "date", assess_months: int = 12):
    """``max(time) - assess_months`` calendar months; None for an empty panel."""
    last = last_time(panel, time)
    return None if last is None else _add_months(last, -assess_months)


def label_split(panel: DataFrame, cutoff, time: str = "date", slice_id: int = 1) -> DataFrame:
    """Add ``slice_id`` and ``role``: testing after ``cutoff``, training on or before it."""
    role = (F.when(F.col(time) > F.lit(cutoff), F.lit(TESTING)).otherwise(F.lit(TRAINING))
            if cutoff is not None else F.lit(TRAINING))
    return panel.withColumns({"slice_id": F.lit(slice_id).cast("int"), "role": role})


def calendar_split(panel: DataFrame, time: str = "date", assess_months: int = 12) -> DataFrame:
    """Hold out the last ``assess_months`` calendar months with one cutoff for all series."""
    return label_split(panel, calendar_cutoff(panel, time, assess_months), time)


def observed_cutoff(panel: DataFrame, time: str = "date", assess_months: int = 12):
    """Cutoff that holds out as many distinct times as the first ``assess_months`` contain.

    Returns the last training time, or a time before every row when all rows
    are held out. Only the distinct times (one row per step) are ranked.
    """
    times = panel.select(time).distinct()
    first = first_time(panel, time)
    if first is None:
        return None
    window_end = _add_months(first, assess_months)
    stats = times.agg(
        F.count(F.when(F.col(time) < F.lit(window_end), 1)).alias("k"),
        F.count(F.lit(1)).alias("n")).first()
    k, n = stats["k"], stats["n"]
    if k >= n:
        return first - dt.timedelta(days=1)
    # The (k+1)-th largest distinct time is the last training time.
    return (times.orderBy(F.col(time).desc()).offset(k).limit(1).first()[0])


def observed_split(panel: DataFrame, time: str = "date", assess_months: int = 12) -> DataFrame:
    """Hold out the k latest distinct times, k being the count in the first ``assess_months``."""
    return label_split(panel, observed_cutoff(panel, time, assess_months), time)


def rolling_origin(panel: DataFrame, time: str = "date", slices: int = 4,
                   assess_months: int = 12) -> DataFrame:
    """Several cumulative splits, slice ``s`` testing the ``s``-th latest period.

    The slice bounds are a handful of literals; each row is repeated once per
    slice it belongs to by a generator, without any join.
    """
    last = last_time(panel, time)
    if last is None:
        return panel.withColumns({"slice_id": F.lit(None).cast("int"), "role": F.lit(None)})
    bounds = F.array(*[
        F.struct(F.lit(s).cast("int").alias("slice_id"),
                 F.lit(_add_months(last, -assess_months * s)).alias("lo"),
                 F.lit(_add_months(last, -assess_months * (s - 1))).alias("hi"))
        for s in range(1, slices + 1)])
    t = F.col(time)
    exploded = panel.withColumn("_slice", F.explode(
        F.filter(bounds, lambda b: t <= b["hi"])))
    return (exploded
            .withColumns({"slice_id": F.col("_slice.slice_id"),
                          "role": F.when(t > F.col("_slice.lo"), F.lit(TESTING))
                                   .otherwise(F.lit(TRAINING))})
            .drop("_slice"))


def training_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("role") == TRAINING)


def testing_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("role") == TESTING)
