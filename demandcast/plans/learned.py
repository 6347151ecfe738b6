"""Jobs of the learned models: pooled GBT, GLM and random forest, the AutoML
search and its leaderboard, out-of-fold scores, stacking, averaging and tuning.

All models share one feature frame: the daily panel split 12 months before
its end, plus the six-month future frame, baked by one recipe fitted on
training rows (calendar signature, alphabetical warehouse index, warehouse
indicators). Testing targets never reach a fit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.models import pooled
from demandcast.models.automl import AutoMLResult, AutoMLSearch
from demandcast.models.ensemble import combine_forecasts
from demandcast.operators import features, frames, split
from demandcast.plans.baseline import weekday_holdout
from demandcast.plans.featuresets import NUMERIC_SIGNATURE_COLUMNS, draft_recipe, fit_on_training
from demandcast.plans.panels import WAREHOUSE
from demandcast.plans.splits import build_calendar_split, build_panel_checkpoint
from demandcast.session import cut_lineage, new_output_dir, write_table

KEYS = WAREHOUSE
TIME = "date"
LABEL = "daily_demand"
ROW_COLUMNS = ["role", "warehouse", "date", "daily_demand"]


def model_recipe() -> Pipeline:
    """Calendar signature, alphabetical warehouse index and warehouse indicators."""
    return Pipeline(stages=[
        features.CalendarSignature(inputCol="date"),
        features.level_indexer("warehouse", "_warehouse_index"),
        features.IndicatorEncoder(inputCols=["warehouse"], dropInput=False),
    ])


def bake(rows: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Fit the recipe on the training rows of ``rows`` and apply it to all of them."""
    recipe = fit_on_training(model_recipe(), rows)
    baked = (recipe.transform(rows)
             .withColumn("warehouse_index", F.col("_warehouse_index").cast("int"))
             .drop("_warehouse_index"))
    return baked, recipe


def indicator_columns(recipe: PipelineModel) -> list[str]:
    return recipe.stages[-1].indicator_columns()


def split_panel(spark: SparkSession, data_dir: str, panel: DataFrame | None) -> DataFrame:
    """The stored daily panel (built here unless given) with its 12-month holdout."""
    rows = build_calendar_split(spark, data_dir) if panel is None else split.calendar_split(panel)
    return rows.drop("slice_id")


def build_model_frame(spark: SparkSession, data_dir: str, with_future: bool = False,
                      panel: DataFrame | None = None):
    """Split rows (and optionally future rows) baked with the model recipe, checkpointed."""
    rows = split_panel(spark, data_dir, panel)
    if with_future:
        future = (frames.future_months(rows, KEYS, TIME, 6)
                  .withColumns({LABEL: F.lit(None).cast("double"), "role": F.lit("future")}))
        rows = rows.unionByName(future)
    baked, recipe = bake(rows)
    return cut_lineage(baked), recipe


def tree_features() -> list[str]:
    return NUMERIC_SIGNATURE_COLUMNS + ["warehouse_index"]


# Calendar fields that are exact affine copies of another field. Least squares
# spans the same space without them, so predictions do not change, but with
# them the normal equations are singular and MLlib falls back to an iterative
# solver (about a hundred Spark jobs instead of one).
AFFINE_COPIES = ("date_mday", "date_wday_xts", "date_month_xts")


def glm_features(training: DataFrame, recipe: PipelineModel) -> list[str]:
    candidates = [c for c in NUMERIC_SIGNATURE_COLUMNS if c not in AFFINE_COPIES]
    return pooled.varying_columns(training, candidates) + indicator_columns(recipe)


def candidate_specs(training: DataFrame, recipe: PipelineModel) -> list[pooled.PooledModelSpec]:
    """The AutoML candidates: linear model, boosted trees, random forest."""
    n_levels = len(recipe.stages[1].labels) + 1
    return [
        pooled.PooledModelSpec("GLM_1", "GLM", glm_features(training, recipe), pooled.linear),
        pooled.PooledModelSpec("GBM_1", "GBM", tree_features(), pooled.gbt,
                               {"n_trees": 50, "max_depth": 5, "max_bins": max(32, n_levels)}),
        pooled.PooledModelSpec("DRF_1", "DRF", tree_features(), pooled.random_forest,
                               {"n_trees": 50, "min_rows_to_split": 2, "max_depth": 10}),
    ]


def run_automl(frame: DataFrame, recipe: PipelineModel, max_runtime_secs: float | None = None,
               max_model_secs: float | None = None) -> AutoMLResult:
    training = split.training_rows(frame)
    search = AutoMLSearch(candidate_specs(training, recipe), KEYS, TIME, LABEL,
                          n_folds=5, seed=786, max_models=3,
                          max_runtime_secs=max_runtime_secs, max_model_secs=max_model_secs)
    return search.fit(training)


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        *KEYS, TIME, F.col(LABEL).alias("observed"), F.col("prediction").alias("predicted"))


def gbt_holdout(frame: DataFrame, recipe: PipelineModel, max_depth: int = 5,
                n_trees: int = 50) -> DataFrame:
    training = split.training_rows(frame)
    n_levels = len(recipe.stages[1].labels) + 1
    spec = pooled.PooledModelSpec("GBM", "GBM", tree_features(), pooled.gbt,
                                  {"n_trees": n_trees, "max_depth": max_depth,
                                   "max_bins": max(32, n_levels)})
    return _scored(pooled.fit(spec, training), split.testing_rows(frame))


def gbt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on calendar features and the warehouse index, predicting every holdout day."""
    frame, recipe = build_model_frame(spark, data_dir)
    return gbt_holdout(frame, recipe)


def glm_holdout(frame: DataFrame, recipe: PipelineModel) -> DataFrame:
    training = split.training_rows(frame)
    model = pooled.fit_linear(glm_features(training, recipe), training, LABEL)
    return _scored(model, split.testing_rows(frame))


def glm_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on varying calendar features and warehouse indicators."""
    frame, recipe = build_model_frame(spark, data_dir)
    return glm_holdout(frame, recipe)


def draft_frame(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    rows = split_panel(spark, data_dir, panel)
    model = fit_on_training(draft_recipe(), rows)
    baked = cut_lineage(model.transform(rows))
    predictors = [c for c in baked.columns if c not in ROW_COLUMNS]
    return baked, predictors


def random_forest_holdout(frame: DataFrame, predictors: list[str]) -> DataFrame:
    model = pooled.fit_deep_forest(predictors, split.training_rows(frame), LABEL, n_trees=500, min_rows_to_split=50)
    return _scored(model, split.testing_rows(frame))


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draft's 500-tree forest on the draft recipe's features, predicting holdout days."""
    frame, predictors = draft_frame(spark, data_dir)
    return random_forest_holdout(frame, predictors)


def automl_search(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Run the search and keep the leaderboard and the out-of-fold predictions as tables."""
    frame, recipe = build_model_frame(spark, data_dir)
    result = run_automl(frame, recipe)
    root = new_output_dir(spark, "automl", out_dir)
    result.leaderboard = write_table(result.leaderboard, f"{root}/leaderboard")
    result.out_of_fold = write_table(result.out_of_fold, f"{root}/out_of_fold")
    return result, frame, recipe


def automl_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three model families ranked by five-fold cross-validated error."""
    return automl_search(spark, data_dir)[0].leaderboard


def automl_budgeted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which candidates the search finished within 5 seconds in all and 3 seconds each, and how they rank."""
    frame, recipe = build_model_frame(spark, data_dir)
    return run_automl(frame, recipe, max_runtime_secs=5, max_model_secs=3).attempts


def kfold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of every AutoML candidate for every training row."""
    return automl_search(spark, data_dir)[0].out_of_fold


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The AutoML candidate with the lowest cross-validated error."""
    board = automl_search(spark, data_dir)[0].leaderboard
    return board.where(F.col("rank") == 1).drop("rank")


def stack_predictions(result: AutoMLResult, frame: DataFrame) -> DataFrame:
    """Linear stacks of the candidates' out-of-fold predictions, applied to holdout rows.

    Stack 'all' uses every candidate; 'best_of_family' the best candidate of
    each family. Weights come from least squares of the actual on the
    members' out-of-fold predictions.
    """
    ids = list(result.models)
    board = {r["model_id"]: r["mse"] for r in result.leaderboard.collect()}
    best_of_family = {}
    for mid in ids:
        fam = result.specs[mid].family
        if fam not in best_of_family or board[mid] < board[best_of_family[fam]]:
            best_of_family[fam] = mid
    stacks = {"all": ids, "best_of_family": sorted(best_of_family.values())}

    oof_wide = (result.out_of_fold.groupBy(*KEYS, TIME, "actual")
                .pivot("model_id", ids).agg(F.first("oof_prediction")))
    testing = split.testing_rows(frame)
    test_wide = None
    for mid in ids:
        scored = result.models[mid].transform(testing).select(
            *KEYS, TIME, F.col("prediction").alias(mid))
        test_wide = scored if test_wide is None else test_wide.join(scored, [*KEYS, TIME])
    outputs = []
    for name, members in stacks.items():
        assembler = VectorAssembler(inputCols=members, outputCol="stack_features")
        lr = pooled.linear(features_col="stack_features", label="actual")
        stack_model = Pipeline(stages=[assembler, lr]).fit(oof_wide)
        outputs.append(stack_model.transform(test_wide).select(
            F.lit(name).alias("stack"), *KEYS, TIME, F.col("prediction").alias("predicted")))
    return outputs[0].unionByName(outputs[1])


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked AutoML candidates ('all' and 'best_of_family') predicting holdout days."""
    result, frame, _ = automl_search(spark, data_dir)
    return stack_predictions(result, frame)


def member_predictions(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Holdout predictions of the GBT, GLM, random forest and baseline models."""
    panel = build_panel_checkpoint(spark, data_dir)
    frame, recipe = build_model_frame(spark, data_dir, panel=panel)
    draft, predictors = draft_frame(spark, data_dir, panel)
    jobs = {
        "gbt": lambda: gbt_holdout(frame, recipe),
        "glm": lambda: glm_holdout(frame, recipe),
        "random_forest": lambda: random_forest_holdout(draft, predictors),
        "baseline": lambda: weekday_holdout(frame, KEYS),
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {k: pool.submit(lambda f: cut_lineage(f()), v) for k, v in jobs.items()}
        members = {k: f.result() for k, f in futures.items()}
    return members, split.testing_rows(frame)


def average_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of the member models' holdout predictions per warehouse and day."""
    members, testing = member_predictions(spark, data_dir)
    long = None
    for name, df in members.items():
        part = df.select(*KEYS, TIME, F.lit(name).alias("member"), F.col("predicted").alias("p"))
        long = part if long is None else long.unionByName(part)
    combined = combine_forecasts(long, KEYS, TIME, member="member", value="p")
    return (testing.select(*KEYS, TIME).join(combined, [*KEYS, TIME], "left")
            .select(*KEYS, TIME, F.coalesce("n_members", F.lit(0)).alias("n_members"),
                    "mean_value", "median_value"))


def tuning_grid(gbt: GBTRegressor) -> list[dict]:
    """Tree depth 3 or 5 times 20 or 50 trees."""
    return (ParamGridBuilder().addGrid(gbt.maxDepth, [3, 5]).addGrid(gbt.maxIter, [20, 50]).build())


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree settings scored by mean holdout RMSE over the rolling-origin slices.

    Each slice bakes its own features (levels learned on its training rows);
    every setting of the grid is fitted on the slice's training rows and
    scored on its testing rows, so no fit sees its own testing targets.
    """
    panel = build_panel_checkpoint(spark, data_dir)
    plan = cut_lineage(split.rolling_origin(panel, slices=4))
    slice_ids = sorted(r["slice_id"] for r in plan.where(F.col("role") == split.TRAINING)
                       .select("slice_id").distinct().collect())
    baked = {s: bake(plan.where(F.col("slice_id") == s).drop("slice_id")) for s in slice_ids}

    def score(task):
        params, s = task
        frame, recipe = baked[s]
        n_levels = len(recipe.stages[1].labels) + 1
        gbt = pooled.gbt(max_bins=max(32, n_levels))
        stage_params = {getattr(gbt, p.name): v for p, v in params.items()}
        pipe = Pipeline(stages=[VectorAssembler(inputCols=tree_features(), outputCol="features"), gbt])
        model = pipe.fit(split.training_rows(frame), stage_params)
        err = F.col(LABEL) - F.col("prediction")
        rmse = model.transform(split.testing_rows(frame)).agg(F.sqrt(F.avg(err * err))).first()[0]
        return params[probe.maxDepth], params[probe.maxIter], rmse

    probe = pooled.gbt()
    grid = tuning_grid(probe)
    tasks = [(params, s) for params in grid for s in slice_ids]
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(score, tasks))
    rows = []
    for params in grid:
        depth, trees = params[probe.maxDepth], params[probe.maxIter]
        vals = [r for d, t, r in results if d == depth and t == trees and r is not None]
        rows.append((depth, trees, len(vals), sum(vals) / len(vals) if vals else None))
    rows.sort(key=lambda r: (float("inf") if r[3] is None else r[3], r[0], r[1]))
    ranked = [(d, t, n, m, i + 1) for i, (d, t, n, m) in enumerate(rows)]
    # Four rows of metrics computed by the fits above.
    return spark.createDataFrame(
        ranked, "max_depth INT, n_trees INT, n_slices INT, mean_rmse DOUBLE, rank INT")
