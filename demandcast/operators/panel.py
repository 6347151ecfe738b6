"""Panels: long tables of (series keys, time, value) and their resampling.

A panel has one row per series and time. Series keys, time and target are
always arguments, so the same operators serve warehouse, product and event
series. Aggregations are partial (map-side) before the shuffle; windows are
only used per series over panel rows, whose count per series is bounded by
the number of time steps, never by the number of raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import day_number, seconds_of_day
from demandcast.functions.parsing import round_half_even


def daily_panel(clean: DataFrame, keys: list[str], time: str = "date",
                value: str = "order_demand", target: str = "daily_demand") -> DataFrame:
    """One rounded total per series and day (ties to even); days without lines have no row."""
    return (clean.groupBy(*keys, time)
            .agg(round_half_even(F.coalesce(F.sum(value), F.lit(0.0)), 0).alias(target)))


def weekly_totals(clean: DataFrame, keys: list[str], time: str = "date",
                  value: str = "order_demand") -> DataFrame:
    """Sum and line count per series and Monday-started week."""
    return (clean.groupBy(*keys, F.trunc(time, "week").alias("week_start"))
            .agg(round_half_even(F.sum(value), 0).alias("weekly_demand"),
                 F.count(F.lit(1)).alias("n_lines")))


def monthly_totals(panel: DataFrame, keys: list[str], time: str = "date",
                   target: str = "daily_demand") -> DataFrame:
    """Sum of the panel values and number of panel rows per series and calendar month."""
    return (panel.groupBy(*keys, F.trunc(time, "month").alias("month_start"))
            .agg(F.sum(target).alias("monthly_demand"),
                 F.count(F.lit(1)).alias("active_days")))


def bucket_start(time_col: str, step_seconds: int) -> F.Column:
    """Wall-clock time rounded down to a multiple of ``step_seconds`` since 1970-01-01 00:00.

    Counts seconds from the fields of the wall-clock time, so it never depends on
    the session time zone; for steps that divide a day, buckets start at midnight.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    time = F.col(time_col)
    seconds = day_number(time).cast("long") * 86_400 + seconds_of_day(time, is_date=False)
    return F.timestamp_add("SECOND", seconds - F.pmod(seconds, F.lit(step_seconds)), epoch)


def resample_fixed(events: DataFrame, keys: list[str], time: str, value: str,
                   step_seconds: int = 2700) -> DataFrame:
    """Totals per series and fixed-length bucket of wall-clock time.

    The total ignores nulls and is 0 when every value is null; ``n_events``
    counts every row. A row without a time stays counted, in a null bucket.
    """
    return (events.groupBy(*keys, bucket_start(time, step_seconds).alias("bucket_start"))
            .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("total_value"),
                 F.count(F.lit(1)).alias("n_events")))


def regular_grid(panel: DataFrame, keys: list[str], time: str = "date") -> DataFrame:
    """Every day from each series' first to last day (its own range only)."""
    bounds = panel.groupBy(*keys).agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    return bounds.select(*keys, F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias(time))


def gap_fill(panel: DataFrame, keys: list[str], time: str = "date",
             target: str = "daily_demand", fill_value: float = 0.0) -> DataFrame:
    """Put each series on a daily grid; added days get ``fill_value`` and ``filled = true``.

    Every row brings the missing days up to its series' next row, so the panel is read once.
    """
    following = F.date_sub(F.lead(time).over(Window.partitionBy(*keys).orderBy(time)), 1)
    spread = (panel.select(*keys, F.col(time).alias("_own"), F.col(target).alias("_value"),
                           F.greatest(F.col(time), following).alias("_until"))
              .select(*keys, "_own", "_value", F.explode(
                  F.sequence("_own", "_until", F.expr("INTERVAL 1 DAY"))).alias(time)))
    filled = F.col(time) != F.col("_own")
    return spread.select(
        *keys, time,
        F.coalesce(F.when(~filled, F.col("_value")), F.lit(float(fill_value))).alias(target),
        filled.alias("filled"))


def gap_profile(panel: DataFrame, keys: list[str], time: str = "date") -> DataFrame:
    """Coverage of each series: first and last day, rows, missing days, median and largest gap.

    Gaps are day differences between consecutive rows; the exact median of a
    series' gaps holds at most one value per day of its range.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    gaps = panel.select(*keys, time, F.datediff(F.col(time), F.lag(time).over(w)).alias("_gap"))
    prof = gaps.groupBy(*keys).agg(
        F.min(time).alias("first_date"), F.max(time).alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile("_gap", 0.5).alias("median_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    span = F.datediff("last_date", "first_date") + 1
    return prof.select(*keys, "first_date", "last_date", "n_rows",
                       span.cast("int").alias("span_days"),
                       (span - F.col("n_rows")).cast("int").alias("missing_days"),
                       F.col("median_gap_days").cast("double"), "max_gap_days")


def series_profile(panel: DataFrame, keys: list[str], time: str = "date",
                   target: str = "daily_demand") -> DataFrame:
    """Level, volatility and peak per series; the peak day is the earliest on ties."""
    y = F.col(target)
    return panel.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(y).alias("total_demand"),
        F.avg(y).alias("mean_demand"),
        F.stddev_samp(y).alias("sd_demand"),
        F.min(y).alias("min_demand"),
        F.max(y).alias("max_demand"),
        F.min_by(F.col(time), F.struct(-y, F.col(time))).alias("peak_date"),
        F.min(time).alias("first_date"),
        F.max(time).alias("last_date"))


def approx_quartiles(panel: DataFrame, keys: list[str], target: str = "daily_demand",
                     accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles per series.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across partitions, so a hot series costs no more memory than a
    small one. With ``accuracy`` A the rank error is at most n / A.
    """
    q = F.percentile_approx(target, [0.25, 0.5, 0.75], accuracy)
    return (panel.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*keys, "n",
                    F.col("_q")[0].cast("double").alias("q25"),
                    F.col("_q")[1].cast("double").alias("q50"),
                    F.col("_q")[2].cast("double").alias("q75")))
