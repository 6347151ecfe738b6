"""Replays of past forecasts from only what was known at the time, and the view of warehouse capacity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.parsing import round_half_even
from demandcast.operators import cleaning
from demandcast.plans.panels import DAILY_DEMAND_PANEL_SQL, WAREHOUSE, build_daily_panel
from demandcast.session import cut_lineage
from demandcast.sources.tables import read_order_lines, read_table

FIRST_ISSUE, LAST_ISSUE = dt.date(2013, 1, 1), dt.date(2016, 7, 1)

WAREHOUSE_CAPACITY_SQL = f"""
SELECT p.warehouse, p.date, p.daily_demand, w.floor_area_m2,
       CASE WHEN isfinite(w.floor_area_m2) AND w.floor_area_m2 > 0 THEN p.daily_demand / w.floor_area_m2 END AS demand_per_m2
FROM ({DAILY_DEMAND_PANEL_SQL}) p LEFT JOIN warehouses w ON p.warehouse = w.warehouse
"""

_KNOWN_LINES = "(SELECT * FROM demand_lines WHERE loaded_at < TIMESTAMP '{issue}')"


def replay_sql(issue: dt.date) -> str:
    """Reference SQL for one issue day: the panel rebuilt from the lines loaded before it."""
    known = DAILY_DEMAND_PANEL_SQL.replace("demand_lines", _KNOWN_LINES.format(issue=issue))
    means = "(SELECT {by} avg(daily_demand) AS m FROM {table} WHERE date < DATE '" + str(issue) + "' GROUP BY ALL)"
    weekday = "warehouse, dayofweek(date) AS wd,"
    return f"""
WITH final AS ({DAILY_DEMAND_PANEL_SQL}), known AS ({known}),
scored AS (
  SELECT f.warehouse, f.daily_demand AS y, coalesce(kw.m, ko.m) AS p, coalesce(fw.m, fo.m) AS h
  FROM final f JOIN {means.format(by="warehouse,", table="known")} ko USING (warehouse)
  JOIN {means.format(by="warehouse,", table="final")} fo USING (warehouse)
  LEFT JOIN {means.format(by=weekday, table="known")} kw ON kw.warehouse = f.warehouse AND kw.wd = dayofweek(f.date)
  LEFT JOIN {means.format(by=weekday, table="final")} fw ON fw.warehouse = f.warehouse AND fw.wd = dayofweek(f.date)
  WHERE f.date >= DATE '{issue}' AND f.date < DATE '{issue}' + INTERVAL 6 MONTH),
missing AS (SELECT warehouse, sum(n) AS n FROM (
  SELECT warehouse, daily_demand AS n FROM final WHERE date < DATE '{issue}' UNION ALL
  SELECT warehouse, -daily_demand FROM known WHERE date < DATE '{issue}') GROUP BY warehouse)
SELECT DATE '{issue}' AS issue_date, warehouse, count(*)::BIGINT AS n_days, sqrt(avg((y - p) * (y - p))) AS rmse,
       sqrt(avg((y - h) * (y - h))) AS hindsight_rmse, any_value(missing.n) AS missing_demand
FROM scored JOIN missing USING (warehouse) GROUP BY warehouse
"""


def warehouse_capacity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per square metre of floor area; null where the area is unknown or not positive."""
    area = F.col("floor_area_m2")
    usable = (area > 0) & (area < float("inf"))  # NaN counts as larger than any number
    warehouses = read_table(spark, data_dir, "warehouses").select("warehouse", "floor_area_m2")
    return (build_daily_panel(spark, data_dir).join(warehouses, "warehouse", "left")
            .withColumn("demand_per_m2", F.when(usable, F.col("daily_demand") / area)))


def _weekday_forecast_inputs(rows: DataFrame, name: str) -> DataFrame:
    """Per issue day and warehouse: means by weekday, the overall mean and the total."""
    y, weekday = F.col("daily_demand"), F.dayofweek("date")
    return rows.groupBy("issue_date", *WAREHOUSE).agg(
        F.array(*[F.avg(F.when(weekday == d, y)) for d in range(1, 8)]).alias(f"{name}_weekdays"),
        F.avg(y).alias(f"{name}_mean"), F.sum(y).alias(f"{name}_total"))


def replay_forecasts(lines: DataFrame, issues: list[dt.date], months: int = 6) -> DataFrame:
    """Score the weekday forecast of every issue day against final demand.

    Lines are summed once by order day and the first issue day that finds them
    loaded; all issue days are derived from those totals, whose number depends
    on the calendar and not on the number of lines.
    """
    # An order day of valid lines; a line is known to every issue day after both its days.
    days = F.array(*[F.lit(day) for day in issues])
    loaded = F.to_date("loaded_at")
    valid = cleaning.valid_lines(lines.withColumn("loaded_on", loaded))
    later = F.filter(days, lambda day: (day > F.col("date")) & (day > F.col("loaded_on")))
    totals = cut_lineage(valid.withColumn("known_from", F.get(later, F.lit(0)))
                         .groupBy(*WAREHOUSE, "date", "known_from").agg(F.sum("order_demand").alias("total")))
    demand = round_half_even(F.coalesce(F.sum("total"), F.lit(0.0)), 0).alias("daily_demand")
    final = cut_lineage(totals.groupBy(*WAREHOUSE, "date").agg(demand))
    known = (totals.where("known_from IS NOT NULL")
             .withColumn("issue_date", F.explode(F.filter(days, lambda day: day >= F.col("known_from"))))
             .groupBy("issue_date", *WAREHOUSE, "date").agg(demand))
    before = final.withColumn("issue_date", F.explode(F.filter(days, lambda day: day > F.col("date"))))
    scored = final.withColumn("issue_date", F.explode(F.filter(
        days, lambda day: (F.col("date") >= day) & (F.col("date") < F.add_months(day, months)))))
    inputs = _weekday_forecast_inputs(known, "known").join(
        _weekday_forecast_inputs(before, "final"), ["issue_date", *WAREHOUSE])

    def error(name: str):
        predicted = F.coalesce(F.element_at(f"{name}_weekdays", F.dayofweek("date")), F.col(f"{name}_mean"))
        return F.sqrt(F.avg((F.col("daily_demand") - predicted) * (F.col("daily_demand") - predicted)))

    return (scored.join(inputs, ["issue_date", *WAREHOUSE]).groupBy("issue_date", *WAREHOUSE)
            .agg(F.count("*").alias("n_days"), error("known").alias("rmse"), error("final").alias("hindsight_rmse"),
                 F.any_value(F.col("final_total") - F.col("known_total")).alias("missing_demand")))


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly forecasts replayed from the lines that had arrived by then, next to hindsight."""
    months = (LAST_ISSUE.year - FIRST_ISSUE.year) * 12 + LAST_ISSUE.month - FIRST_ISSUE.month
    issues = [dt.date(FIRST_ISSUE.year + (FIRST_ISSUE.month - 1 + k) // 12, (FIRST_ISSUE.month - 1 + k) % 12 + 1, 1)
              for k in range(months + 1)]
    return replay_forecasts(read_order_lines(spark, data_dir), issues)
