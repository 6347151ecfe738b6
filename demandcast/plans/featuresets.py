"""Feature-set jobs: calendar signature, Fourier terms, recipes, levels, lags and rolling windows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import SIGNATURE_FIELDS
from demandcast.operators import features, frames, panel, split
from demandcast.plans.panels import (DAILY_DEMAND_PANEL_SQL, GAP_FILLED_DAILY_PANEL_SQL, WAREHOUSE,
                                     build_daily_panel)
from demandcast.plans.splits import CALENDAR_TIME_SPLIT_SQL, build_calendar_split

SIGNATURE_COLUMNS = [f"date_{f}" for f in SIGNATURE_FIELDS]
NUMERIC_SIGNATURE_COLUMNS = [c for c in SIGNATURE_COLUMNS if not c.endswith("_lbl")]
FOURIER_COLUMNS = [f"date_{fn}365_k{k}" for k in range(1, 6) for fn in ("sin", "cos")]
# Calendar fields the draft recipe removes: time of day and zero-based copies.
DRAFT_REMOVED_PARTS = ["am_pm", "hour", "minute", "second", "xts"]

CALENDAR_SIGNATURE_SQL = f"""
SELECT warehouse, date, daily_demand,
  CAST(epoch(date) AS BIGINT) AS date_index_num,
  CAST(year(date) AS INTEGER) AS date_year,
  CAST(isoyear(date) AS INTEGER) AS date_year_iso,
  CAST(CASE WHEN month(date) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS date_half,
  CAST(quarter(date) AS INTEGER) AS date_quarter,
  CAST(month(date) AS INTEGER) AS date_month,
  CAST(month(date) - 1 AS INTEGER) AS date_month_xts,
  monthname(date) AS date_month_lbl,
  CAST(day(date) AS INTEGER) AS date_day,
  0 AS date_hour, 0 AS date_minute, 0 AS date_second, 0 AS date_hour12, 1 AS date_am_pm,
  CAST(dayofweek(date) + 1 AS INTEGER) AS date_wday,
  CAST(dayofweek(date) AS INTEGER) AS date_wday_xts,
  dayname(date) AS date_wday_lbl,
  CAST(day(date) AS INTEGER) AS date_mday,
  CAST(date - CAST(date_trunc('quarter', date) AS DATE) + 1 AS INTEGER) AS date_qday,
  CAST(dayofyear(date) AS INTEGER) AS date_yday,
  CAST((day(date) + dayofweek(CAST(date_trunc('month', date) AS DATE)) + 1 - 2) // 7 + 1 AS INTEGER)
    AS date_mweek,
  CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS date_week,
  CAST(week(date) AS INTEGER) AS date_week_iso,
  CAST(((dayofyear(date) - 1) // 7 + 1) % 2 AS INTEGER) AS date_week2,
  CAST(((dayofyear(date) - 1) // 7 + 1) % 3 AS INTEGER) AS date_week3,
  CAST(((dayofyear(date) - 1) // 7 + 1) % 4 AS INTEGER) AS date_week4,
  CAST((day(date) - 1) // 7 + 1 AS INTEGER) AS date_mday7
FROM ({DAILY_DEMAND_PANEL_SQL})
"""

FOURIER_TERMS_SQL = f"""
SELECT warehouse, date, daily_demand,
""" + ",\n".join(
    f"  {fn}(2 * pi() * {k} * (date - DATE '1970-01-01') / 365.0) AS date_{fn}365_k{k}"
    for k in range(1, 6) for fn in ("sin", "cos")) + f"""
FROM ({DAILY_DEMAND_PANEL_SQL})
"""

LAG_FEATURES_SQL = f"""
SELECT warehouse, date, daily_demand, filled,
""" + ",\n".join(
    f"  lag(daily_demand, {k}) OVER (PARTITION BY warehouse ORDER BY date) AS lag_{k}"
    for k in (1, 7, 28, 182)) + f"""
FROM ({GAP_FILLED_DAILY_PANEL_SQL})
"""

ROLLING_WINDOW_FEATURES_SQL = f"""
SELECT warehouse, date, daily_demand,
  avg(daily_demand) OVER w7 AS roll7_mean, sum(daily_demand) OVER w7 AS roll7_sum,
  stddev_samp(daily_demand) OVER w7 AS roll7_sd, min(daily_demand) OVER w7 AS roll7_min,
  max(daily_demand) OVER w7 AS roll7_max, avg(daily_demand) OVER w28 AS roll28_mean
FROM ({GAP_FILLED_DAILY_PANEL_SQL})
WINDOW w7 AS (PARTITION BY warehouse ORDER BY date
              RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       w28 AS (PARTITION BY warehouse ORDER BY date
               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

WAREHOUSE_LEVELS_SQL = f"""
WITH s AS ({CALENDAR_TIME_SPLIT_SQL}),
lv AS (SELECT warehouse, row_number() OVER (ORDER BY warehouse) - 1 AS idx
       FROM (SELECT DISTINCT warehouse FROM s WHERE role = 'training')),
n AS (SELECT count(*) AS n FROM lv)
SELECT w.warehouse, CAST(coalesce(lv.idx, n.n) AS INTEGER) AS level_index,
       lv.idx IS NOT NULL AS seen_in_training
FROM (SELECT DISTINCT warehouse FROM s) w LEFT JOIN lv ON w.warehouse = lv.warehouse, n
"""

WAREHOUSE_DUMMIES_SQL = f"""
WITH s AS ({CALENDAR_TIME_SPLIT_SQL}),
lv AS (SELECT DISTINCT warehouse AS level FROM s WHERE role = 'training'),
nb AS (SELECT level FROM lv WHERE level > (SELECT min(level) FROM lv))
SELECT s.warehouse, s.date, s.role, nb.level,
       CAST(CASE WHEN s.warehouse = nb.level THEN 1 ELSE 0 END AS INTEGER) AS indicator
FROM s, nb
"""


def calendar_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily panel with the 27 calendar features of each day."""
    return features.CalendarSignature(inputCol="date").transform(
        build_daily_panel(spark, data_dir))


def fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily panel with yearly sine and cosine terms (period 365 days, five harmonics)."""
    return features.FourierTerms(inputCol="date", period=365.0, harmonics=5).transform(
        build_daily_panel(spark, data_dir))


def draft_recipe() -> Pipeline:
    """Calendar features without time of day and zero-based fields, Fourier terms, name indicators."""
    return Pipeline(stages=[
        features.CalendarSignature(inputCol="date"),
        features.DropColumns(contains=DRAFT_REMOVED_PARTS),
        features.FourierTerms(inputCol="date", period=365.0, harmonics=5),
        features.IndicatorEncoder(inputCols=["date_month_lbl", "date_wday_lbl"]),
    ])


def fit_on_training(recipe: Pipeline, split_rows: DataFrame) -> PipelineModel:
    return recipe.fit(split.training_rows(split_rows))


def draft_recipe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split row with the draft recipe's features, levels learned on training rows."""
    rows = build_calendar_split(spark, data_dir).drop("slice_id")
    model = fit_on_training(draft_recipe(), rows)
    out = model.transform(rows)
    front = ["role", "warehouse", "date", "daily_demand"]
    return out.select(*front, *[c for c in out.columns if c not in front])


def article_recipe() -> Pipeline:
    """The article's recipe: calendar signature plus the alphabetical warehouse index."""
    return Pipeline(stages=[
        features.CalendarSignature(inputCol="date"),
        features.level_indexer("warehouse", "_warehouse_index"),
    ])


def prepared_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel]:
    """Training, testing and future rows with the article's features, fitted on training rows."""
    rows = build_calendar_split(spark, data_dir).drop("slice_id")
    future = (frames.future_months(rows, WAREHOUSE, "date", 6)
              .withColumns({"daily_demand": F.lit(None).cast("double"), "role": F.lit("future")}))
    model = fit_on_training(article_recipe(), rows)
    all_rows = rows.unionByName(future)
    out = (model.transform(all_rows)
           .withColumn("warehouse_index", F.col("_warehouse_index").cast("int"))
           .drop("_warehouse_index"))
    return out.select("role", "warehouse", "date", "daily_demand", *SIGNATURE_COLUMNS,
                      "warehouse_index"), model


def prepared_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, testing and future rows baked with one recipe fitted on training rows."""
    return prepared_rows(spark, data_dir)[0]


def warehouse_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical warehouse indexes from training rows; unseen warehouses get the extra index."""
    rows = build_calendar_split(spark, data_dir)
    indexer = features.level_indexer("warehouse", "_idx").fit(split.training_rows(rows))
    n_levels = len(indexer.labels)
    distinct = rows.select("warehouse").distinct()
    return (indexer.transform(distinct)
            .select("warehouse", F.col("_idx").cast("int").alias("level_index"))
            .withColumn("seen_in_training", F.col("level_index") < F.lit(n_levels)))


def warehouse_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long indicator encoding of the warehouse, levels learned on training rows."""
    rows = build_calendar_split(spark, data_dir)
    enc = features.IndicatorEncoder(inputCols=["warehouse"], dropInput=False).fit(
        split.training_rows(rows))
    levels = enc.levels["warehouse"][1:]
    if not levels:
        return rows.select("warehouse", "date", "role", F.lit(None).cast("string").alias("level"),
                           F.lit(None).cast("int").alias("indicator")).limit(0)
    long = rows.select("warehouse", "date", "role",
                       F.explode(F.array(*[F.lit(v) for v in levels])).alias("level"))
    return long.withColumn("indicator", (F.col("warehouse") == F.col("level")).cast("int"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand 1, 7, 28 and 182 days earlier on each warehouse's zero-filled daily grid."""
    grid = panel.gap_fill(build_daily_panel(spark, data_dir), WAREHOUSE)
    return features.lag_features(grid, WAREHOUSE, "date", "daily_demand", [1, 7, 28, 182])


def rolling_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 7- and 28-day statistics of each warehouse's past demand, excluding the day itself."""
    grid = panel.gap_fill(build_daily_panel(spark, data_dir), WAREHOUSE)
    out = features.rolling_features(grid, WAREHOUSE, "date", "daily_demand",
                                    {7: ["mean", "sum", "sd", "min", "max"], 28: ["mean"]})
    return out.drop("filled")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten calendar and Fourier features most correlated with daily demand on training rows."""
    rows = split.training_rows(build_calendar_split(spark, data_dir))
    feats = features.FourierTerms(inputCol="date").transform(
        features.CalendarSignature(inputCol="date").transform(rows))
    return features.correlation_ranking(
        feats, NUMERIC_SIGNATURE_COLUMNS + FOURIER_COLUMNS, "daily_demand", top_k=10)
