"""Operators on small hand-built inputs, including dirty and edge-case rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from demandcast.functions.calendar import signature_columns
from demandcast.operators import cleaning, features, frames, panel, split
from demandcast.sources.tables import ORDER_LINE_SCHEMA

D = dt.date


def _lines(spark, rows):
    ts = dt.datetime(2017, 1, 2, 3, 4, 5)
    data = [(i, "P1", w, "C1", d, q, ts, "f.csv") for i, (w, d, q) in enumerate(rows)]
    return spark.createDataFrame(data, ORDER_LINE_SCHEMA)


DIRTY = [
    ("Whse_A", "2012/7/27", "100 "),
    ("Whse_A", "2012/07/27", "50"),
    ("Whse_A", "2012/7/27", "(30)"),
    ("Whse_C", "2012/7/27", "0"),
    ("Whse_C", "2011/12/31", "10"),
    ("Whse_C", "2017/1/1", "10"),
    ("Whse_J", "NA", "10"),
    ("Whse_J", "2016/2/30", "10"),
    ("Whse_J", "2016/2/29", "2.5"),
    ("Whse_S", "2016/12/30", "3.5"),
    ("Whse_S", "2016/12/30", "1,000"),
    ("Whse_S", "2016/12/30", "NaN"),
    ("Whse_S", None, "5"),
    ("Whse_S", "2016-03-04", "5"),
    ("Whse_S", "2016/3/4", None),
    ("Whse_S", "2016/3/4", " (100) "),
    ("Whse_S", "2016/3/4", "0000000000000000000126.000000000000000000"),
    ("Whse_S", "2016/3/5", "1e3"),
    ("Whse_S", "2016/3/5", "Infinity"),
    ("Whse_S", "2016/3/5", "1d"),
    ("Whse_S", "2014/13/01", "7"),
    ("Whse_S", "2012/7/027", "7"),
]


def test_dirty_lines_give_expected_panel(spark):
    clean = cleaning.valid_lines(_lines(spark, DIRTY))
    got = {(r.warehouse, r.date): r.daily_demand
           for r in panel.daily_panel(clean, ["warehouse"]).collect()}
    assert got == {("Whse_A", D(2012, 7, 27)): 150.0, ("Whse_J", D(2016, 2, 29)): 2.0,
                   ("Whse_S", D(2016, 12, 30)): 4.0, ("Whse_S", D(2016, 3, 4)): 126.0}


def test_first_failing_reason(spark):
    got = [r.reason for r in cleaning.with_validation(_lines(spark, DIRTY)).orderBy("line_id").collect()]
    assert got == [None, None, "not_positive", "not_positive", "out_of_range", "out_of_range",
                   "no_date", "no_date", None, None, "not_a_number", "not_a_number", "no_date",
                   "no_date", "not_a_number", "not_positive", None, "not_a_number", "not_a_number",
                   "not_a_number", "no_date", "no_date"]


def test_quarantine_and_clean_lines_partition_the_input(spark):
    lines = _lines(spark, DIRTY)
    n_clean = cleaning.clean_order_lines(lines).count()
    n_bad = cleaning.rejected_order_lines(lines).count()
    assert n_clean + n_bad == len(DIRTY)


def test_duplicate_report_flags_disagreeing_copies(spark):
    ts = dt.datetime(2016, 1, 1)
    rows = [(1, "P", "Whse_A", "C", "2016/1/1", "5", ts, "a"),
            (1, "P", "Whse_A", "C", "2016/1/1", "5", ts, "a"),
            (2, "P", "Whse_A", "C", "2016/1/1", "5", ts + dt.timedelta(days=1), "b"),
            (2, "P", "Whse_A", None, "2016/1/1", "7", ts, "a"),
            (3, "P", "Whse_A", "C", "2016/1/1", "5", ts, "a")]
    out = {r.line_id: r for r in cleaning.duplicate_deliveries(
        spark.createDataFrame(rows, ORDER_LINE_SCHEMA)).collect()}
    assert set(out) == {1, 2}
    assert out[1].copies == 2 and out[1].differing is False
    assert out[2].differing is True and out[2].order_demand == "7" and out[2].source_file == "a"


def test_only_repeated_deliveries_are_grouped_with_their_texts(spark):
    ts = dt.datetime(2017, 1, 2)
    rows = [(k, "P1", "W", "C1", "2012/7/27", "5", ts, "f.csv") for k in [None, None, 1, 2, 2, *range(3, 50)]]
    report = cleaning.duplicate_deliveries(spark.createDataFrame(rows, ORDER_LINE_SCHEMA))
    assert {(r.line_id, r.copies) for r in report.collect()} == {(None, 2), (2, 2)}
    assert "LeftSemi" in report._jdf.queryExecution().optimizedPlan().toString()


CALENDAR_ROWS = {
    D(2015, 12, 8): dict(index_num=1449532800, year_iso=2015, half=2, quarter=4, wday=3, qday=69,
                         yday=342, mweek=2, week=49, week_iso=50, mday7=2),
    D(2016, 1, 3): dict(index_num=1451779200, year_iso=2015, half=1, quarter=1, wday=1, qday=3,
                        yday=3, mweek=2, week=1, week_iso=53, mday7=1),
    D(2016, 2, 29): dict(index_num=1456704000, year_iso=2016, half=1, quarter=1, wday=2, qday=60,
                         yday=60, mweek=5, week=9, week_iso=9, mday7=5),
    D(2016, 12, 30): dict(index_num=1483056000, year_iso=2016, half=2, quarter=4, wday=6, qday=91,
                          yday=365, mweek=5, week=53, week_iso=52, mday7=5),
}


def test_calendar_signature_known_days(spark):
    df = spark.createDataFrame([(d,) for d in CALENDAR_ROWS], "date date")
    out = df.withColumns(signature_columns("date")).collect()
    for r in out:
        for field, value in CALENDAR_ROWS[r.date].items():
            assert r[f"date_{field}"] == value, (r.date, field)
        assert r.date_month_lbl and r.date_wday_lbl and r.date_am_pm == 1 and r.date_hour == 0


def test_calendar_signature_of_timestamps(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 3, 15, 45, 10),)], "ts timestamp_ntz")
    r = df.withColumns(signature_columns("ts", is_date=False)).first()
    assert (r.ts_hour, r.ts_minute, r.ts_second, r.ts_hour12, r.ts_am_pm) == (15, 45, 10, 3, 2)
    assert r.ts_index_num == 1451779200 + 15 * 3600 + 45 * 60 + 10


def test_calendar_cutoff_and_future_frame(spark):
    p = spark.createDataFrame([("W", D(2016, 12, 30), 1.0), ("V", D(2016, 8, 31), 1.0),
                               ("W", D(2015, 12, 30), 1.0), ("W", D(2015, 12, 31), 1.0)],
                              "warehouse string, date date, daily_demand double")
    roles = {(r.warehouse, r.date): r.role for r in split.calendar_split(p).collect()}
    assert roles[("W", D(2015, 12, 30))] == "training" and roles[("W", D(2015, 12, 31))] == "testing"
    fut = frames.future_months(p, ["warehouse"], "date", 6)
    w = sorted(r.date for r in fut.where("warehouse = 'W'").collect())
    v = sorted(r.date for r in fut.where("warehouse = 'V'").collect())
    assert len(w) == 182 and w[0] == D(2016, 12, 31) and w[-1] == D(2017, 6, 30)
    assert v[-1] == D(2017, 2, 28)


def test_leap_day_cutoff(spark):
    p = spark.createDataFrame([("W", D(2016, 2, 29), 1.0), ("W", D(2015, 2, 28), 2.0),
                               ("W", D(2015, 3, 1), 3.0)], "warehouse string, date date, daily_demand double")
    roles = {r.date: r.role for r in split.calendar_split(p).collect()}
    assert roles == {D(2016, 2, 29): "testing", D(2015, 2, 28): "training", D(2015, 3, 1): "testing"}


def test_observed_split_holds_out_k_latest_days(spark):
    days = [D(2012, 1, 1) + dt.timedelta(days=3 * i) for i in range(200)]
    p = spark.createDataFrame([("W", d, 1.0) for d in days], "warehouse string, date date, daily_demand double")
    out = split.observed_split(p, assess_months=12)
    k = sum(1 for d in days if d < D(2013, 1, 1))
    testing = sorted(r.date for r in out.where("role = 'testing'").collect())
    assert testing == days[-k:]


def test_rolling_origin_slices_are_time_ordered(spark):
    days = [D(2012, 1, 1) + dt.timedelta(days=i) for i in range(0, 1800, 5)]
    p = spark.createDataFrame([("W", d, 1.0) for d in days], "warehouse string, date date, daily_demand double")
    plan = split.rolling_origin(p, slices=4).collect()
    for s in range(1, 5):
        tr = [r.date for r in plan if r.slice_id == s and r.role == "training"]
        te = [r.date for r in plan if r.slice_id == s and r.role == "testing"]
        assert te and (not tr or max(tr) < min(te))
    first = {r.date: r.role for r in plan if r.slice_id == 1}
    assert first == {r.date: r.role for r in split.calendar_split(p).collect()}


def test_gap_fill_and_lags(spark):
    p = spark.createDataFrame([("W", D(2016, 1, 1), 5.0), ("W", D(2016, 1, 4), 7.0),
                               ("V", D(2016, 1, 2), 1.0)], "warehouse string, date date, daily_demand double")
    grid = panel.gap_fill(p, ["warehouse"])
    rows = {(r.warehouse, r.date): (r.daily_demand, r.filled) for r in grid.collect()}
    assert rows == {("W", D(2016, 1, 1)): (5.0, False), ("W", D(2016, 1, 2)): (0.0, True),
                    ("W", D(2016, 1, 3)): (0.0, True), ("W", D(2016, 1, 4)): (7.0, False),
                    ("V", D(2016, 1, 2)): (1.0, False)}
    lags = {(r.warehouse, r.date): r.lag_3 for r in
            features.lag_features(grid, ["warehouse"], "date", "daily_demand", [3]).collect()}
    assert lags[("W", D(2016, 1, 4))] == 5.0 and lags[("V", D(2016, 1, 2))] is None


def test_rolling_features_exclude_current_day(spark):
    p = spark.createDataFrame([("W", D(2016, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(10)],
                              "warehouse string, date date, daily_demand double")
    out = {r.date: r for r in features.rolling_features(
        p, ["warehouse"], "date", "daily_demand", {3: ["mean", "sum", "sd", "min", "max"]}).collect()}
    assert out[D(2016, 1, 1)].roll3_mean is None
    assert out[D(2016, 1, 2)].roll3_sd is None and out[D(2016, 1, 2)].roll3_sum == 0.0
    r = out[D(2016, 1, 10)]
    assert (r.roll3_mean, r.roll3_sum, r.roll3_min, r.roll3_max) == (7.0, 21.0, 6.0, 8.0)


def test_indicator_encoder_learns_levels_on_training_rows(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",)], "w string")
    enc = features.IndicatorEncoder(inputCols=["w"], dropInput=False).fit(train)
    out = enc.transform(spark.createDataFrame([("a",), ("c",), ("z",), (None,)], "w string")).collect()
    assert enc.indicator_columns() == ["w_b", "w_c"]
    assert [(r.w_b, r.w_c) for r in out] == [(0, 0), (0, 1), (0, 0), (0, 0)]


def test_drop_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, date_hour int")
    assert features.DropColumns(contains=["hour"]).transform(df).columns == ["a"]
    with pytest.raises(ValueError):
        features.DropColumns(names=["date"]).transform(df)


def test_correlation_ranking_matches_brute_force(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    y = rng.normal(size=50)
    cols = {"x1": y * 2 + rng.normal(size=50) * 0.1, "x2": -y + rng.normal(size=50),
            "x3": rng.normal(size=50), "c": np.ones(50)}
    rows = [tuple(float(cols[c][i]) for c in cols) + (float(y[i]),) for i in range(50)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, c double, y double")
    got = [(r.feature, r.rank) for r in features.correlation_ranking(
        df, ["x1", "x2", "x3", "c"], "y", top_k=2).orderBy("rank").collect()]
    brute = sorted(["x1", "x2", "x3"], key=lambda c: -abs(np.corrcoef(cols[c], y)[0, 1]))[:2]
    assert got == [(brute[0], 1), (brute[1], 2)]


def test_subdaily_buckets_start_at_midnight(spark):
    ev = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 0, 44, 59), 1.0),
                                ("a", dt.datetime(2024, 1, 1, 0, 45, 0), 2.0),
                                ("a", dt.datetime(2024, 1, 2, 0, 10), None),
                                (None, None, 3.0)], "event_type string, ts timestamp_ntz, value double")
    out = {(r.event_type, r.bucket_start): (r.total_value, r.n_events)
           for r in panel.resample_fixed(ev, ["event_type"], "ts", "value", 2700).collect()}
    assert out == {("a", dt.datetime(2024, 1, 1, 0, 0)): (1.0, 1),
                   ("a", dt.datetime(2024, 1, 1, 0, 45)): (2.0, 1),
                   ("a", dt.datetime(2024, 1, 2, 0, 0)): (0.0, 1), (None, None): (3.0, 1)}


def test_combine_forecasts_mean_median_and_weights(spark):
    from demandcast.models.ensemble import combine_forecasts
    rows = [("W", D(2016, 1, 1), "a", 1.0), ("W", D(2016, 1, 1), "b", 3.0),
            ("W", D(2016, 1, 1), "c", 10.0), ("W", D(2016, 1, 1), "d", None),
            ("W", D(2016, 1, 2), "a", 4.0), ("W", D(2016, 1, 2), "b", 6.0)]
    long = spark.createDataFrame(rows, "warehouse string, date date, member string, predicted double")
    out = {r.date: r for r in combine_forecasts(long, ["warehouse"], weights={"a": 3, "b": 1}).collect()}
    first, second = out[D(2016, 1, 1)], out[D(2016, 1, 2)]
    assert (first.n_members, first.mean_value, first.median_value) == (3, 14 / 3, 3.0)
    assert first.weighted_value == 1.5 and second.median_value == 5.0
    assert second.weighted_value == 4.5


def test_per_series_prediction_bounds(spark):
    from demandcast.operators import forecast
    cal = spark.createDataFrame(
        [(1, "M", "A", D(2016, 1, 1), 10.0, 8.0, 2.0), (1, "M", "A", D(2016, 1, 2), 10.0, 12.0, -2.0),
         (1, "M", "B", D(2016, 1, 1), 10.0, 6.0, 4.0), (1, "M", "B", D(2016, 1, 2), 10.0, 14.0, -4.0)],
        "model_id int, model_desc string, warehouse string, date date, actual double, "
        "prediction double, residual double")
    pooled = {(r.warehouse, r.date): r.conf_hi - r.value
              for r in forecast.prediction_rows(cal, ["warehouse"], "date").collect()}
    per = {(r.warehouse, r.date): r.conf_hi - r.value
           for r in forecast.prediction_rows(cal, ["warehouse"], "date", per_series=True).collect()}
    z = forecast.Z_95
    assert pooled[("A", D(2016, 1, 1))] == pytest.approx(z * math.sqrt(10.0))
    assert per[("A", D(2016, 1, 1))] == pytest.approx(z * 2.0)
    assert per[("B", D(2016, 1, 2))] == pytest.approx(z * 4.0)


def test_indicator_encoder_refuses_wide_columns(spark):
    df = spark.createDataFrame([(str(i),) for i in range(50)], "w string")
    with pytest.raises(ValueError):
        features.IndicatorEncoder(inputCols=["w"], maxLevels=10).fit(df)


def test_infer_step_days(spark):
    every_third = [("W", D(2016, 1, 1) + dt.timedelta(days=3 * i), 1.0) for i in range(20)]
    p = spark.createDataFrame(every_third + [("V", D(2016, 1, 2), 1.0)],
                              "warehouse string, date date, daily_demand double")
    # Distinct days 1, 2, 4, 7, ... give gaps 1, 2 and then eighteen 3s.
    assert frames.infer_step_days(p) == 3
    daily = spark.createDataFrame([("W", D(2016, 1, 1) + dt.timedelta(days=i), 1.0) for i in range(10)],
                                  "warehouse string, date date, daily_demand double")
    assert frames.infer_step_days(daily) == 1
    single = spark.createDataFrame([("W", D(2016, 1, 1), 1.0)], "warehouse string, date date, daily_demand double")
    assert frames.infer_step_days(single) is None


def test_fitted_recipe_saves_and_loads(spark, scratch_dir):
    import os
    from pyspark.ml import Pipeline, PipelineModel
    rows = spark.createDataFrame([("Whse_A", D(2016, 1, 1)), ("Whse_C", D(2016, 1, 2)),
                                  ("Whse_J", D(2016, 1, 3))], "warehouse string, date date")
    recipe = Pipeline(stages=[features.CalendarSignature(inputCol="date"),
                              features.FourierTerms(inputCol="date", harmonics=2),
                              features.DropColumns(contains=["xts"]),
                              features.IndicatorEncoder(inputCols=["warehouse"], dropInput=False)]).fit(rows)
    path = os.path.join(scratch_dir, "recipe")
    recipe.save(path)
    loaded = PipelineModel.load(path)
    assert loaded.stages[-1].indicator_columns() == ["warehouse_whse_c", "warehouse_whse_j"]
    a = recipe.transform(rows).orderBy("date").collect()
    b = loaded.transform(rows).orderBy("date").collect()
    assert a == b


def test_buckets_and_gaps_keep_the_wall_clock_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist on this day in that zone.
        events = spark.sql("SELECT 1 AS k, TIMESTAMP_NTZ'2024-03-10 02:30:00' AS t")
        start = events.select(panel.bucket_start("t", 2700).cast("string")).first()[0]
        days = spark.sql("SELECT * FROM VALUES (1, DATE'2024-03-09', 5.0D), (1, DATE'2024-03-12', NULL) AS p(k, d, y)")
        filled = {(str(r["d"]), r["y"], r["filled"]) for r in panel.gap_fill(days, ["k"], "d", "y").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert start == "2024-03-10 02:15:00"
    assert filled == {("2024-03-09", 5.0, False), ("2024-03-10", 0.0, True), ("2024-03-11", 0.0, True),
                      ("2024-03-12", 0.0, False)}


def test_levels_with_similar_names_get_their_own_indicators(spark):
    rows = spark.createDataFrame([("A",), ("Whse A",), ("Whse_A",), ("whse_a",)], "w string")
    fitted = features.IndicatorEncoder(inputCols=["w"], dropInput=False).fit(rows)
    assert len(set(fitted.indicator_columns())) == 3
    sums = [sum(r[c] for c in fitted.indicator_columns()) for r in fitted.transform(rows).orderBy("w").collect()]
    assert sums == [0, 1, 1, 1]
