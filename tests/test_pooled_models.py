"""Searches within time limits, forests without a depth limit, and the model over all product series."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.models import pooled
from demandcast.operators import features, split
from demandcast.plans.panels import build_product_panel
from demandcast.session import cut_lineage


@pytest.fixture(scope="module")
def rows(spark):
    """600 invented days of one series whose demand follows ``x``."""
    random = np.random.default_rng(5)
    data = [("A", dt.date(2020, 1, 1) + dt.timedelta(k), float(x), float(random.normal()), float(3 * x + random.normal()))
            for k, x in enumerate(random.integers(0, 400, 600))]
    return cut_lineage(spark.createDataFrame(data, "warehouse string, date date, x double, z double, daily_demand double"))


def linear_after(seconds: float):
    """A stand-in for a slow model: Spark jobs for so many seconds, then least squares."""
    class Slow(pooled.LinearRegression):
        def _fit(self, dataset):
            end = time.monotonic() + seconds
            while time.monotonic() < end:
                dataset.agg(F.count("*")).first()
            return super()._fit(dataset)
    return lambda: Slow(labelCol="daily_demand")


def test_forest_parts_average_and_no_tree_stops_at_a_depth_limit(rows):
    model = pooled.fit_deep_forest(["x", "z"], rows, n_trees=25, min_rows_to_split=2, part_trees=10)
    parts = model.stages[1:-1]
    assert [part.getNumTrees for part in parts] == [10, 10, 5]
    assert 8 < max(tree.depth for part in parts for tree in part.trees) < pooled.DEEPEST
    sample = rows.limit(20)
    scored = model.transform(sample).toPandas()
    assert list(scored.columns) == [*rows.columns, "features", "prediction"]
    expected = sum(np.array([tree.predict(v) for v in scored["features"]]) for part in parts for tree in part.trees) / 25
    assert np.allclose(scored["prediction"], expected)
    again = pooled.fit_deep_forest(["x", "z"], rows.orderBy("x"), n_trees=25, min_rows_to_split=2, part_trees=10)
    assert again.transform(sample).toPandas()["prediction"].tolist() == scored["prediction"].tolist()


def test_training_means_leave_out_the_row_itself(spark):
    data = [(role, value, k, float(k * k)) for k, (role, value) in enumerate(
        [("training", "a")] * 12 + [("training", None)] * 3 + [("testing", "a"), ("testing", "new"), ("testing", None)])]
    rows = spark.createDataFrame(data, "role string, v string, id int, y double").withColumn("part", F.expr("pmod(xxhash64(id), 5)"))
    found = features.with_training_mean(rows, "v", "y", ["id"], weight=2).collect()
    overall = np.mean([y for role, _, _, y in data if role == "training"])
    assert len(found) == len(data)
    for row in found:
        others = [r["y"] for r in found if r["role"] == "training" and r["v"] == row["v"]
                  and (row["role"] == "testing" or r["part"] != row["part"])]
        assert row["v_mean"] == pytest.approx((sum(others) + 2 * overall) / (len(others) + 2))
