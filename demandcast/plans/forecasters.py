"""The library's models as forecasters (see ``operators.model_table``), and the jobs built on them:
the model table for any models, the saved workflow, and backtests over training windows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.models import pooled
from demandcast.models.baseline import MODEL_DESC, WeekdayMeanForecaster
from demandcast.operators import features, frames, panel, split
from demandcast.operators.forecast import Z_95
from demandcast.operators.model_table import Forecaster, ModelEntry, model_table_forecast, predictions
from demandcast.plans import learned, local_models
from demandcast.plans.featuresets import SIGNATURE_COLUMNS
from demandcast.plans.panels import WAREHOUSE
from demandcast.plans.splits import build_calendar_split, build_panel_checkpoint
from demandcast.session import cut_lineage, new_output_dir

KEYS, TIME, LABEL = WAREHOUSE, "date", "daily_demand"
COVERAGE_SCHEMA = ("slice_id int, model string, warehouse string, n_test long, n_bounded long, n_inside long, "
                   "coverage double, spread double")


def weekday_means(training: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each series' training mean for the weekday, else for all days."""
    return WeekdayMeanForecaster(KEYS).fit(training).transform(wanted.select(*KEYS, TIME))


def series_model(kind: str) -> Forecaster:
    """A model fitted to each series alone ('ets' or 'arima'), on its daily grid with zeros for missing days.

    The grid ends on the last training day of all series, or before the first wanted day of the series.
    """
    def forecast(training: DataFrame, wanted: DataFrame) -> DataFrame:
        last = split.last_time(training)
        if last is None:
            return wanted.select(*KEYS, TIME, F.lit(None).cast("double").alias("predicted")).limit(0)
        reach = wanted.groupBy(*KEYS).agg(F.least(F.date_sub(F.min(TIME), 1), F.lit(last)).alias("grid_end"),
                                          F.max(TIME).alias("horizon_end"))
        ends = (training.groupBy(*KEYS).agg(F.max(TIME).alias("own_end")).join(reach, KEYS).where("own_end < grid_end")
                .select(*KEYS, F.col("grid_end").alias(TIME), F.lit(0.0).alias(LABEL)))
        grid = panel.gap_fill(training.select(*KEYS, TIME, LABEL).unionByName(ends), KEYS)
        return local_models.series_forecasts(grid, reach, KEYS, kind)
    return forecast


def boosted_trees(training: DataFrame, wanted: DataFrame) -> DataFrame:
    """Boosted trees on the calendar features and the warehouse index that both tables hold."""
    if not training.head(1):
        return wanted.select(*KEYS, TIME, F.lit(None).cast("double").alias("predicted")).limit(0)
    levels = training.agg(F.max("warehouse_index")).first()[0] + 2
    spec = pooled.PooledModelSpec("GBM", "GBM", learned.tree_features(), pooled.gbt, {"max_bins": max(32, levels)})
    return pooled.fit(spec, training).transform(wanted).withColumnRenamed("prediction", "predicted")


class SearchWinner:
    """The winner of the model search: chosen on the first training rows, later only fitted again."""

    def __init__(self, recipe: PipelineModel):
        self.recipe, self.spec = recipe, None

    def __call__(self, training: DataFrame, wanted: DataFrame) -> DataFrame:
        if self.spec is None:
            result = learned.run_automl(training, self.recipe)
            self.spec = result.specs[result.best_id]
            model = result.best_model()
        else:
            model = pooled.fit(self.spec, training)
        return model.transform(wanted).withColumnRenamed("prediction", "predicted")


def series_mean(training: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each series' mean over the rows it is fitted on."""
    means = training.groupBy(*KEYS).agg(F.avg(LABEL).alias("predicted"))
    return wanted.select(*KEYS, TIME).join(means, KEYS)


def forecast_models(spark: SparkSession, data_dir: str, own_models: list[ModelEntry]) -> DataFrame:
    """The library's four models and the caller's own in one forecast table, with all feature columns."""
    frame, recipe = learned.build_model_frame(spark, data_dir, with_future=True)
    entries = [
        ModelEntry(1, MODEL_DESC, weekday_means),
        ModelEntry(2, "BEST MODEL", SearchWinner(recipe)),
        ModelEntry(3, "AUTO ARIMA", series_model("arima")),
        ModelEntry(4, "ETS", series_model("ets")),
    ]
    table = model_table_forecast(frame, [*entries, *own_models], KEYS)
    front = ["model_id", "model_desc", "key", "value", "conf_lo", "conf_hi", "role", *KEYS, TIME, LABEL]
    return table.select(*front, *SIGNATURE_COLUMNS, "warehouse_index")


def model_table_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate, refit and forecast with all models, a caller's own (the series' mean) among them."""
    return forecast_models(spark, data_dir, [ModelEntry(5, "CALLER MODEL", series_mean)])


def scoring_workflow(n_levels: int) -> Pipeline:
    """Feature steps and boosted trees as one pipeline from raw warehouse and date to ``prediction``."""
    return Pipeline(stages=[
        features.CalendarSignature(inputCol=TIME),
        features.level_indexer("warehouse", "_index"),
        SQLTransformer(statement="SELECT *, CAST(_index AS INT) AS warehouse_index FROM __THIS__"),
        VectorAssembler(inputCols=learned.tree_features(), outputCol="features"),
        pooled.gbt(max_bins=max(32, n_levels + 1)),
    ])


def saved_workflow_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the workflow, save it, load it and score holdout and future days with both copies."""
    rows = cut_lineage(build_calendar_split(spark, data_dir).select("role", *KEYS, TIME, LABEL))
    training = split.training_rows(rows).select(*KEYS, TIME, LABEL)
    n_levels = training.agg(F.approx_count_distinct("warehouse", 0.01)).first()[0]
    fitted = scoring_workflow(int(1.05 * n_levels) + 1).fit(training)
    path = new_output_dir(spark, "workflow", out_dir)
    fitted.save(path)
    raw = split.testing_rows(rows).select("role", *KEYS, TIME).unionByName(
        frames.future_months(rows, KEYS, TIME, 6).withColumn("role", F.lit("future")))
    first = fitted.transform(raw).select("role", *KEYS, TIME, F.col("prediction").alias("predicted"))
    again = PipelineModel.load(path).transform(first)
    return again.select("role", *KEYS, TIME, "predicted", F.col("prediction").alias("predicted_reloaded"))


BACKTEST_MODELS: dict[str, Forecaster] = {"weekday_mean": weekday_means, "gbt": boosted_trees, "ets": series_model("ets")}


def window_scores(rows: DataFrame, windows: list[dict], models: dict[str, Forecaster] = BACKTEST_MODELS) -> DataFrame:
    """Errors of each model fitted on each window's rows alone.

    A window has ``slice_id``, ``train_window``, ``after`` (None: no lower
    bound), ``until`` and ``test_end``; training rows lie in (after, until], testing
    rows in (until, test_end]. Features are learned on the training rows.
    """
    def score(task: tuple[dict, str]) -> tuple:
        window, name = task
        day = F.col(TIME)
        inside = day <= F.lit(window["test_end"])
        if window["after"] is not None:
            inside = inside & (day > F.lit(window["after"]))
        role = F.when(day > F.lit(window["until"]), split.TESTING).otherwise(split.TRAINING)
        own = rows.where(inside).withColumn("role", role)
        if name == "gbt":
            own = cut_lineage(learned.bake(own)[0])
        training, testing = split.training_rows(own), split.testing_rows(own)
        scored = predictions(ModelEntry(0, name, models[name]), training, testing, KEYS, TIME)
        error = F.col(LABEL) - F.col("predicted")
        n_test, rmse, mae = scored.agg(F.count("*"), F.sqrt(F.avg(error * error)), F.avg(F.abs(error))).first()
        return (window["slice_id"], window["train_window"], name, window["test_end"], training.count(), n_test, rmse, mae)

    with ThreadPoolExecutor(max_workers=6) as pool:
        found = list(pool.map(score, [(window, name) for name in sorted(models, key=lambda m: m != "gbt") for window in windows]))
    # One row of figures per window and model.
    return rows.sparkSession.createDataFrame(found, "slice_id int, train_window string, model string, test_end date, "
                                                    "n_train long, n_test long, rmse double, mae double")


def training_windows(first, last, test_months: int = 6, limit_months: int = 24) -> list[dict]:
    """Slices of half-year steps from the end, as long as a limited window still reaches the first rows."""
    back = lambda months: split._add_months(last, -months)
    windows, slice_id = [], 1
    while first is not None and back(test_months * slice_id + test_months + limit_months) >= first:
        until = back(test_months * slice_id + test_months)
        for name, after in (("all", None), ("limited", back(test_months * slice_id + test_months + limit_months))):
            windows.append({"slice_id": slice_id, "train_window": name, "after": after, "until": until,
                            "test_end": back(test_months * (slice_id - 1))})
        slice_id += 1
    return windows


def training_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models backtested with all earlier rows and with the last two years only."""
    rows = build_panel_checkpoint(spark, data_dir)
    return window_scores(rows, training_windows(split.first_time(rows), split.last_time(rows)))


def bounded_coverage(rows: DataFrame, slices: int = 3, models: dict[str, Forecaster] = BACKTEST_MODELS,
                     z: float = Z_95) -> DataFrame:
    """How often bounds set on one year hold in the next, per slice, model and series.

    A slice's spread is the model's root mean squared residual on the testing rows of the slice
    before it in time; its bounds lie ``z`` spreads around the predictions of the model fitted anew.
    """
    last = split.last_time(rows)
    if last is None:
        return rows.sparkSession.createDataFrame([], COVERAGE_SCHEMA)

    def holdout(task: tuple[int, str]) -> DataFrame:
        slice_id, name = task
        until, test_end = (split._add_months(last, -12 * k) for k in (slice_id, slice_id - 1))
        own = split.label_split(rows.where(F.col(TIME) <= F.lit(test_end)), until).drop("slice_id")
        if name == "gbt" and split.training_rows(own).head(1):
            own = cut_lineage(learned.bake(own)[0])
        return cut_lineage(predictions(ModelEntry(0, name, models[name]), split.training_rows(own), split.testing_rows(own), KEYS, TIME)
                           .select(*KEYS, F.col(LABEL).alias("observed"), "predicted"))

    tasks = [(slice_id, name) for name in models for slice_id in range(1, slices + 2)]
    with ThreadPoolExecutor(max_workers=6) as pool:
        scored = dict(zip(tasks, pool.map(holdout, tasks)))
    out = rows.sparkSession.createDataFrame([], COVERAGE_SCHEMA)
    for slice_id, name in tasks:
        if slice_id > slices:
            continue
        residual = F.col("observed") - F.col("predicted")
        spread = F.lit(scored[slice_id + 1, name].agg(F.sqrt(F.avg(residual * residual))).first()[0]).cast("double")
        bounded = F.col("predicted").isNotNull() & spread.isNotNull()
        inside = F.col("observed").between(F.col("predicted") - z * spread, F.col("predicted") + z * spread)
        counts = scored[slice_id, name].groupBy(*KEYS).agg(
            F.count("*").alias("n_test"), F.count_if(bounded).alias("n_bounded"), F.count_if(inside).alias("n_inside"))
        out = out.unionByName(counts.select(
            F.lit(slice_id).cast("int").alias("slice_id"), F.lit(name).alias("model"), *KEYS, "n_test", "n_bounded", "n_inside",
            F.try_divide("n_inside", "n_bounded").alias("coverage"), spread.alias("spread")))
    return out


def interval_coverage_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of later days within 95% bounds, for three yearly slices, three models and every warehouse."""
    return bounded_coverage(build_panel_checkpoint(spark, data_dir))
