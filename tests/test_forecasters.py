"""The model table, the saved workflow, per-series competitions, replays and backtests, by their laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from demandcast.operators.model_table import ModelEntry, model_table_forecast
from demandcast.plans import forecasters, replay
from demandcast.plans.baseline import product_baseline_accuracy
from demandcast.plans.panels import build_product_panel
from tests.compare import assert_same_rows, duckdb_rows


def daily(n: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(50, 9, n) + np.arange(n) % 7 * 4


@pytest.fixture(scope="module")
def split_rows(spark):
    """Two invented series of 60 days, the last 20 held out, and 5 future days."""
    rows = [(role, w, dt.date(2020, 1, 1) + dt.timedelta(k), None if role == "future" else float(y), k)
            for w in ("A", "B") for k, y in enumerate([*daily(60, ord(w)), *[0] * 5])
            for role in ["training" if k < 40 else "testing" if k < 60 else "future"]]
    return spark.createDataFrame(rows, "role string, warehouse string, date date, daily_demand double, day int").cache()


def test_models_of_any_kind_share_a_table_and_do_not_touch_each_other(spark, split_rows):
    own = ModelEntry(9, "MINE", lambda training, wanted: wanted.select("warehouse", "date").crossJoin(
        training.agg(F.max("daily_demand").alias("predicted"))))
    others = [ModelEntry(1, "MEANS", forecasters.weekday_means), ModelEntry(2, "ETS", forecasters.series_model("ets"))]
    table = model_table_forecast(split_rows, [*others, own], ["warehouse"]).toPandas()
    without = model_table_forecast(split_rows, others, ["warehouse"]).toPandas()
    order = ["key", "model_id", "warehouse", "date"]
    kept = table[table["model_id"] != 9].sort_values(order).reset_index(drop=True)
    assert kept.equals(without.sort_values(order).reset_index(drop=True))
    mine = table[table["model_id"] == 9]
    truth = split_rows.toPandas()
    past = truth[truth["role"] == "training"]["daily_demand"].max()
    assert set(mine[mine["role"] == "testing"]["value"]) == {past} and len(mine) == 50
    assert set(mine[mine["role"] == "future"]["value"]) == {truth["daily_demand"].max()}
    tested = truth[truth["role"] == "testing"]["daily_demand"]
    spread = 1.959964 * np.sqrt(((tested - past) ** 2).mean())
    assert np.allclose(mine[mine["role"] == "testing"]["conf_hi"], past + spread) and mine[mine["role"] == "future"]["conf_lo"].isna().all()
    assert table["day"].notna().all() and table[table["key"] == "actual"]["value"].tolist() == truth["daily_demand"].dropna().tolist()


def test_a_workflow_predicts_the_same_after_loading(spark, tiny_dir, scratch_dir):
    scored = forecasters.saved_workflow_scoring(spark, tiny_dir, f"{scratch_dir}/workflow").toPandas()
    assert np.isfinite(scored["predicted"]).all() and (scored["predicted"] == scored["predicted_reloaded"]).all()
    assert set(scored["role"]) == {"testing", "future"}
    unseen = spark.createDataFrame([("Whse_new", dt.date(2016, 3, 1))], "warehouse string, date date")
    assert np.isfinite(PipelineModel.load(f"{scratch_dir}/workflow").transform(unseen).first()["prediction"])


def test_capacity_view_equals_sql(spark, tiny_dir):
    assert_same_rows(replay.warehouse_capacity_view(spark, tiny_dir), replay.WAREHOUSE_CAPACITY_SQL, tiny_dir)


def test_replay_equals_sql_for_single_issue_days(spark, tiny_dir):
    found = replay.point_in_time_backtest(spark, tiny_dir).toPandas()
    assert (found["missing_demand"] >= 0).all()
    for issue in (dt.date(2013, 1, 1), dt.date(2014, 8, 1), dt.date(2016, 7, 1)):
        columns, expected = duckdb_rows(replay.replay_sql(issue), tiny_dir)
        own = found[found["issue_date"] == issue].sort_values("warehouse")
        assert len(own) == len(expected) and columns == list(found.columns)
        for row, other in zip(own.itertuples(index=False), sorted(expected, key=lambda r: r[1])):
            assert row[1] == other[1] and np.allclose(np.array(row[2:], float), np.array(other[2:], float))


def test_no_fit_sees_rows_outside_its_window(spark):
    rows = [("A", dt.date(2012, 1, 1) + dt.timedelta(k), float(k)) for k in range(1400)]
    table = spark.createDataFrame(rows, "warehouse string, date date, daily_demand double")
    seen = []

    def spy(training, wanted):
        seen.append(training.agg(F.min("date"), F.max("date")).first())
        return forecasters.series_mean(training, wanted)

    windows = forecasters.training_windows(rows[0][1], rows[-1][1])
    found = forecasters.window_scores(table, windows, {"mean": spy}).collect()
    assert {(r["slice_id"], r["train_window"]) for r in found} == {(s, w) for s in (1, 2) for w in ("all", "limited")}
    expected = {(max(rows[0][1], w["after"] + dt.timedelta(1)) if w["after"] else rows[0][1], w["until"]) for w in windows}
    assert {tuple(r) for r in seen} == expected and all(r["n_test"] > 300 for r in found)


def test_bounds_come_from_the_year_before(spark):
    # Constant years: errors of one year are known exactly, so is what the next year's bounds hold.
    days = [dt.date(2012, 1, 1) + dt.timedelta(k) for k in range(5 * 365 + 2)]
    table = spark.createDataFrame([("A", d, {2015: 10.0, 2016: 11.0}.get(d.year, 0.0)) for d in days],
                                  "warehouse string, date date, daily_demand double")
    found = {r["slice_id"]: r for r in forecasters.bounded_coverage(table, models={"mean": forecasters.series_mean}).collect()}
    assert found[1]["spread"] == pytest.approx(10, rel=0.02) and found[1]["coverage"] == 1
    assert found[2]["spread"] == 0 and found[2]["n_inside"] <= 2
