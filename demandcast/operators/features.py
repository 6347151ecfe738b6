"""Feature stages: calendar signature, Fourier terms, indicators, levels, lags and rolling windows.

Stages that learn something (indicator levels, category indexes) are
``pyspark.ml`` estimators fitted on training rows only, so testing and future
rows never change them; one fitted ``PipelineModel`` serves training, testing
and future rows alike. Stateless stages are transformers made of built-in
expressions, which keeps feature plans inside whole-stage code generation.
"""

from __future__ import annotations

import json
import re

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import StringIndexer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import fourier_columns, signature_columns
from demandcast.functions.errors import safe_corr
from demandcast.operators.split import TRAINING


class CalendarSignature(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the 27 calendar features of a date or timestamp column, prefixed with its name."""

    isDate = Param(Params._dummy(), "isDate", "the input column is a date (no time of day)",
                   typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol: str = "date", isDate: bool = True):
        super().__init__()
        self._setDefault(inputCol="date", isDate=True)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(signature_columns(self.getInputCol(), self.getOrDefault("isDate")))


class FourierTerms(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds sine and cosine terms of a seasonal period, counted in days since 1970-01-01."""

    period = Param(Params._dummy(), "period", "season length in days",
                   typeConverter=TypeConverters.toFloat)
    harmonics = Param(Params._dummy(), "harmonics", "number of sine/cosine pairs",
                      typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str = "date", period: float = 365.0, harmonics: int = 5):
        super().__init__()
        self._setDefault(inputCol="date", period=365.0, harmonics=5)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(fourier_columns(
            self.getInputCol(), self.getOrDefault("period"), self.getOrDefault("harmonics")))


class DropColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drops columns by exact name or by substring; an unknown exact name is an error."""

    names = Param(Params._dummy(), "names", "columns to drop", typeConverter=TypeConverters.toListString)
    contains = Param(Params._dummy(), "contains", "drop columns whose name contains any of these",
                     typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, names: list[str] | None = None, contains: list[str] | None = None):
        super().__init__()
        self._setDefault(names=[], contains=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.getOrDefault("names")
        missing = [n for n in names if n not in dataset.columns]
        if missing:
            raise ValueError(f"cannot drop unknown columns {missing}")
        parts = self.getOrDefault("contains")
        drop = set(names) | {c for c in dataset.columns if any(p in c for p in parts)}
        return dataset.drop(*[c for c in dataset.columns if c in drop])


def _level_name(level: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", level.lower()).strip("_")


def _indicator_names(column: str, levels: list[str]) -> dict[str, str]:
    """Column name of each level but the first; names that clash get a number."""
    names: dict[str, str] = {}
    for level in levels[1:]:
        name = plain = f"{column}_{_level_name(level) or 'level'}"
        number = 2
        while name in names.values():
            name, number = f"{plain}_{number}", number + 1
        names[level] = name
    return names


class IndicatorEncoder(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the sorted levels of text columns and encodes them as 0/1 indicator columns.

    Levels are sorted by code point; the first is the baseline and gets no
    column. Each other level gets ``<column>_<level in lower case>``, with a
    number behind it where two levels would share a name. A level
    unseen at fit time, or a null, gives 0 in every indicator.
    """

    dropInput = Param(Params._dummy(), "dropInput", "drop the encoded text columns",
                      typeConverter=TypeConverters.toBoolean)
    maxLevels = Param(Params._dummy(), "maxLevels", "largest number of levels per column",
                      typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, dropInput: bool = True,
                 maxLevels: int = 1000):
        super().__init__()
        self._setDefault(dropInput=True, maxLevels=1000)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "IndicatorEncoderModel":
        cols = self.getInputCols()
        limit = self.getOrDefault("maxLevels")
        # Indicators suit low-cardinality columns; check the size with a bounded
        # sketch before the level sets are gathered.
        approx = dataset.agg(*[F.approx_count_distinct(c).alias(c) for c in cols]).first()
        wide = [c for c in cols if approx[c] > limit]
        if wide:
            raise ValueError(f"columns {wide} have more than {limit} levels; index them instead")
        sets = dataset.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
        levels = {c: list(sets[c] or []) for c in cols}
        return IndicatorEncoderModel(inputCols=cols, dropInput=self.getOrDefault("dropInput"),
                                     levelsJson=json.dumps(levels))


class IndicatorEncoderModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted indicator encoder; the learned levels are a param, so the model saves and loads."""

    dropInput = Param(Params._dummy(), "dropInput", "drop the encoded text columns",
                      typeConverter=TypeConverters.toBoolean)
    levelsJson = Param(Params._dummy(), "levelsJson", "sorted levels per column, as JSON",
                       typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, dropInput: bool = True,
                 levelsJson: str = "{}"):
        super().__init__()
        self._setDefault(dropInput=True, levelsJson="{}")
        self._set(**self._input_kwargs)

    @property
    def levels(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault("levelsJson"))

    def indicator_columns(self) -> list[str]:
        levels = self.levels
        return [name for c in self.getInputCols() for name in _indicator_names(c, levels[c]).values()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        new = {}
        levels = self.levels
        for c in self.getInputCols():
            for v, name in _indicator_names(c, levels[c]).items():
                new[name] = F.when(F.col(c) == F.lit(v), 1).otherwise(0).cast("int")
        out = dataset.withColumns(new)
        if self.getOrDefault("dropInput"):
            out = out.drop(*self.getInputCols())
        return out


def level_indexer(input_col: str, output_col: str) -> StringIndexer:
    """Alphabetical category index learned on training rows; unseen values get the extra index."""
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="alphabetAsc", handleInvalid="keep")


def lag_features(grid: DataFrame, keys: list[str], time: str, target: str,
                 lags: list[int]) -> DataFrame:
    """``lag_<k>``: the target k steps earlier in the same series, null before its start.

    Expects a regular grid (see ``panel.gap_fill``). Each window partition is
    one series, whose size is bounded by its number of days.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    return grid.withColumns({f"lag_{k}": F.lag(F.col(target).cast("double"), k).over(w)
                             for k in lags})


def rolling_features(grid: DataFrame, keys: list[str], time: str, target: str,
                     windows: dict[int, list[str]]) -> DataFrame:
    """Rolling statistics over the ``w`` days before each row, excluding the row itself.

    ``windows`` maps a window length in days to the statistics wanted among
    mean, sum, sd (sample), min and max; columns are ``roll<w>_<stat>``.
    """
    day = F.unix_date(F.col(time))
    base = Window.partitionBy(*keys).orderBy(day)
    y = F.col(target).cast("double")
    stats = {"mean": F.avg, "sum": F.sum, "sd": F.stddev_samp, "min": F.min, "max": F.max}
    cols = {}
    for w, wanted in windows.items():
        frame = base.rangeBetween(-w, -1)
        for s in wanted:
            cols[f"roll{w}_{s}"] = stats[s](y).over(frame)
    return grid.withColumns(cols)


def correlation_ranking(rows: DataFrame, features: list[str], target: str,
                        top_k: int = 10) -> DataFrame:
    """Rank features by absolute Pearson correlation with the target.

    One aggregate computes every correlation at once; features that are
    constant on ``rows`` have no correlation and are not ranked. Ties (equal to
    12 decimals) go to the feature name first in code-point order.
    """
    y = F.col(target).cast("double")
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs.append(F.abs(safe_corr(x, y)).alias(f))
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}`" for f in features)
    long = wide.selectExpr(f"stack({len(features)}, {stack}) AS (feature, abs_corr)")
    ranked = long.where(F.col("abs_corr").isNotNull() & ~F.isnan("abs_corr"))
    # One row per candidate feature: ranking them in a single window partition is bounded.
    w = Window.orderBy(F.desc(F.round("abs_corr", 12)), F.asc("feature"))
    return (ranked.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top_k))


def with_training_mean(rows: DataFrame, column: str, target: str, row_key: list[str], weight: float = 20.0,
                       parts: int = 5) -> DataFrame:
    """``<column>_mean``: mean target of the training rows with the same value, for columns of any number of values.

    The mean of all training rows counts like ``weight`` further rows, so rare values stay near it and unseen
    ones equal it. A training row leaves out the fifth of rows that its key falls into, so it never
    meets its own target. Nulls are a value of their own. The means are aggregated before they meet the rows.
    """
    own_part = F.pmod(F.xxhash64(*row_key), F.lit(parts))
    training = rows.where(F.col("role") == TRAINING)
    overall = F.lit(training.agg(F.avg(target)).first()[0]).cast("double")
    sums = training.groupBy(F.col(column).alias("_value"), own_part.alias("part")).agg(
        F.sum(F.col(target).cast("double")).alias("total"), F.count(target).alias("n"))
    sums = sums.groupBy("_value").agg(F.sum("total").alias("_total"), F.sum("n").alias("_n"),
                                      F.collect_list(F.struct("part", "total", "n")).alias("_parts"))
    own = F.when(F.col("role") == TRAINING, F.filter("_parts", lambda p: p["part"] == own_part)[0])
    left_out = lambda name: F.coalesce(own[name], F.lit(0))
    mean = (F.col("_total") - left_out("total") + weight * overall) / (F.col("_n") - left_out("n") + weight)
    return (rows.join(sums, F.col(column).eqNullSafe(F.col("_value")), "left")
            .withColumn(f"{column}_mean", F.coalesce(mean, overall)).drop("_value", "_total", "_n", "_parts"))
