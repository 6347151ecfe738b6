"""Pooled (global) models: one MLlib model trained over all series at once.

The series key enters as a predictor: an alphabetical index for trees, 0/1
indicators for linear models. Training rows are assembled into one vector
column; MLlib then trains with distributed aggregations, so the cost grows
with rows and features, not with the number of series.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import cut_lineage

SEED = 786
# MLlib's own bound on the levels of a tree.
DEEPEST = 30


def varying_columns(rows: DataFrame, columns: list[str]) -> list[str]:
    """The columns that take more than one value on ``rows`` (one aggregate)."""
    if not columns:
        return []
    stats = rows.agg(*[(F.min(c) != F.max(c)).alias(c) for c in columns]).first()
    return [c for c in columns if stats[c]]


def gbt(features_col: str = "features", label: str = "daily_demand", max_depth: int = 5,
        n_trees: int = 50, max_bins: int = 32, min_leaf_rows: int = 1, seed: int = SEED) -> GBTRegressor:
    """Gradient-boosted regression trees (squared loss)."""
    return GBTRegressor(featuresCol=features_col, labelCol=label, maxDepth=max_depth,
                        maxIter=n_trees, stepSize=0.1, maxBins=max_bins, seed=seed,
                        minInstancesPerNode=min_leaf_rows,
                        predictionCol="prediction")


def linear(features_col: str = "features", label: str = "daily_demand") -> LinearRegression:
    """Unpenalised least squares with an intercept (normal equations)."""
    return LinearRegression(featuresCol=features_col, labelCol=label, regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, standardization=True,
                            solver="normal", predictionCol="prediction")


def random_forest(features_col: str = "features", label: str = "daily_demand",
                  n_trees: int = 500, min_rows_to_split: int = 50, max_depth: int = DEEPEST,
                  seed: int = SEED) -> RandomForestRegressor:
    """Random forest averaging ``n_trees`` trees of at most ``max_depth`` levels.

    MLlib bounds the size of each child rather than of the node being split,
    so a node needs ``min_rows_to_split`` rows when each child must hold at
    least half of that.
    """
    return RandomForestRegressor(featuresCol=features_col, labelCol=label, numTrees=n_trees,
                                 minInstancesPerNode=max(1, min_rows_to_split // 2),
                                 maxDepth=max_depth, seed=seed, subsamplingRate=1.0,
                                 featureSubsetStrategy="onethird", predictionCol="prediction")


@dataclass
class PooledModelSpec:
    """A family of pooled models: its id, its predictors and an MLlib estimator factory."""

    model_id: str
    family: str
    feature_cols: list[str]
    make: object
    params: dict = field(default_factory=dict)

    def pipeline(self) -> Pipeline:
        assembler = VectorAssembler(inputCols=self.feature_cols, outputCol="features")
        return Pipeline(stages=[assembler, self.make(**self.params)])


def fit(spec: PooledModelSpec, training: DataFrame) -> PipelineModel:
    if spec.family == "GLM":
        return fit_linear(spec.feature_cols, training, spec.params.get("label", "daily_demand"))
    return spec.pipeline().fit(training)


def fit_linear(feature_cols: list[str], training: DataFrame,
               label: str = "daily_demand") -> PipelineModel:
    """Least squares; MLlib itself turns to an iterative solver where the equations are singular.

    Predictors are centred first: seconds since 1970 and years vary little against
    their size, which would cost the normal equations most of their digits.
    """
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="raw_features")
    centred = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=False)
    return Pipeline(stages=[assembler, centred, linear(label=label)]).fit(training)


def fit_deep_forest(feature_cols: list[str], training: DataFrame, label: str = "daily_demand", n_trees: int = 500,
                    min_rows_to_split: int = 50, part_trees: int = 50, part_rows: int = 100_000,
                    seed: int = SEED) -> PipelineModel:
    """A random forest whose trees end only where a node has too few rows to be split.

    Deep trees have many open nodes at once, and MLlib keeps statistics for all of them. So the forest is
    grown in parts of ``part_trees`` trees with seeds of their own, side by side, and predicts the mean over
    all trees. Rows are dealt by their values, ``part_rows`` to a partition, and sorted, so the same rows and
    seed give the same trees.
    """
    columns = [*feature_cols, label]
    rows = training.select(*columns)
    rows = cut_lineage(rows.repartition(rows.count() // part_rows + 1, *columns).sortWithinPartitions(*columns))
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    assembled = assembler.transform(rows)
    sizes = [min(part_trees, n_trees - done) for done in range(0, n_trees, part_trees)]
    names = [f"_forest_{k}" for k in range(len(sizes))]

    def grow(k: int):
        part = random_forest(label=label, n_trees=sizes[k], min_rows_to_split=min_rows_to_split, seed=seed + k)
        return part.setPredictionCol(names[k]).setMaxMemoryInMB(1024).fit(assembled)

    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(grow, range(len(sizes))))
    total = " + ".join(f"{size} * {name}" for size, name in zip(sizes, names))
    mean = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(names)}), ({total}) / {n_trees} AS prediction FROM __THIS__")
    return PipelineModel(stages=[assembler, *parts, mean])
