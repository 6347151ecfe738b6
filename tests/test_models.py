"""Models on planted signals, and the laws their jobs promise."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.models import pooled
from demandcast.models.baseline import WeekdayMeanForecaster
from demandcast.operators import split
from demandcast.plans import learned

D = dt.date


def _series(values, start=D(2012, 1, 1), key="W"):
    return [(key, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]


def test_weekday_baseline_is_exact_on_weekly_series(spark):
    pattern = [1, 50, 60, 55, 52, 58, 20]
    rows = _series([pattern[(D(2012, 1, 1) + dt.timedelta(days=i)).weekday()] for i in range(120)])
    df = spark.createDataFrame(rows, "warehouse string, date date, daily_demand double")
    model = WeekdayMeanForecaster(["warehouse"]).fit(df.where("date < '2012-03-15'"))
    out = model.transform(df.where("date >= '2012-03-15'")).collect()
    assert all(r.predicted == r.daily_demand for r in out)


def test_baseline_ignores_testing_targets(spark, tiny_dir):
    from demandcast.plans.baseline import weekday_holdout
    from demandcast.plans.splits import build_calendar_split
    rows = build_calendar_split(spark, tiny_dir)
    changed = rows.withColumn("daily_demand", F.when(F.col("role") == "testing", F.lit(-1.0))
                              .otherwise(F.col("daily_demand")))
    a = {(r.warehouse, r.date): r.predicted for r in weekday_holdout(rows, ["warehouse"]).collect()}
    b = {(r.warehouse, r.date): r.predicted for r in weekday_holdout(changed, ["warehouse"]).collect()}
    assert a == b


def test_glm_residuals_sum_to_zero_on_training_rows(spark, tiny_dir):
    frame, recipe = learned.build_model_frame(spark, tiny_dir)
    training = split.training_rows(frame)
    from demandcast.models import pooled
    model = pooled.fit_linear(learned.glm_features(training, recipe), training)
    total = model.transform(training).agg(F.sum(F.col("daily_demand") - F.col("prediction"))).first()[0]
    scale = training.agg(F.sum(F.abs("daily_demand"))).first()[0]
    assert abs(total) < 1e-6 * scale


def test_fourier_terms_with_least_squares_recover_yearly_amplitude(spark):
    from demandcast.models import pooled
    from demandcast.operators.features import FourierTerms
    rng = np.random.default_rng(786)
    start = D(2012, 1, 1)
    rows = []
    for i in range(5 * 365):
        day = start + dt.timedelta(days=i)
        t = (day - D(1970, 1, 1)).days
        rows.append(("yearly", day, 100 + 20 * math.sin(2 * math.pi * t / 365) + rng.normal()))
    df = spark.createDataFrame(rows, "warehouse string, date date, daily_demand double")
    feats = FourierTerms(period=365.0, harmonics=2).transform(df)
    cols = [c for c in feats.columns if "365_k" in c]
    model = pooled.fit_linear(cols, feats)
    coef = dict(zip(cols, model.stages[-1].coefficients.toArray()))
    assert abs(coef["date_sin365_k1"] - 20) < 1 and abs(coef["date_cos365_k1"]) < 1
    assert abs(model.stages[-1].intercept - 100) < 1


def test_linear_model_is_the_least_squares_minimum(spark):
    days = np.arange(600)
    draw = np.random.default_rng(5)
    x = np.column_stack([1.3e9 + 86400.0 * days, 2012.0 + days // 365, days % 7])
    y = 3000 + 2.0 * days - 150 * (days // 365) + 40 * (days % 7) + draw.normal(0, 50, len(days))
    rows = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)],
                                 "seconds double, year double, weekday double, daily_demand double")
    model = pooled.fit_linear(["seconds", "year", "weekday"], rows)
    found = np.array([r[0] for r in model.transform(rows).orderBy("seconds").select("prediction").collect()])
    centred = np.column_stack([np.ones(len(days)), (x - x.mean(0)) / x.std(0)])
    assert np.allclose(found, centred @ np.linalg.lstsq(centred, y, rcond=None)[0], atol=1e-6)
