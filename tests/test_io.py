"""CSV round trips, the incremental panel refresh and the approximate quartiles."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

from pyspark.sql import functions as F
from demandcast.plans import featuresets, panels


def _multiset(df, cols):
    def norm(v):
        return "" if v is None else v
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def _panel_rows(df):
    return {(r.warehouse, r.date): r.daily_demand for r in df.collect()}


def test_approx_quartiles_are_within_rank_error(spark, small_dir):
    prod = panels.build_product_panel(spark, small_dir)
    approx = {(r.warehouse, r.product_code): r for r in
              panels.approx_daily_demand_quartiles(spark, small_dir).collect()}
    values = {}
    for r in prod.collect():
        values.setdefault((r.warehouse, r.product_code), []).append(r.daily_demand)
    assert set(values) == set(approx)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        a = approx[key]
        assert a.n == n and a.q25 <= a.q50 <= a.q75
        for p, q in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_draft_recipe_columns(spark, tiny_dir):
    cols = featuresets.draft_recipe_features(spark, tiny_dir).columns
    assert cols[:4] == ["role", "warehouse", "date", "daily_demand"]
    assert not any(p in c for c in cols for p in ("am_pm", "hour", "minute", "second", "xts"))
    assert "date_month_lbl_april" not in cols and "date_wday_lbl_friday" not in cols
    assert "date_month_lbl_august" in cols and "date_wday_lbl_wednesday" in cols
    assert "date_sin365_k5" in cols and "date_month_lbl" not in cols


def test_prepared_feature_sets_laws(spark, tiny_dir):
    out = featuresets.prepared_feature_sets(spark, tiny_dir)
    roles = {r.role: r["count"] for r in out.groupBy("role").count().collect()}
    assert set(roles) == {"training", "testing", "future"}
    fut = out.where("role = 'future'")
    assert fut.where(F.col("daily_demand").isNotNull()).count() == 0
    assert out.where(F.col("warehouse_index").isNull()).count() == 0
    assert len(out.columns) == 32


def test_select_features_ranks_ten(spark, tiny_dir):
    out = featuresets.select_features(spark, tiny_dir).orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, 11))
    assert all(out[i].abs_corr >= out[i + 1].abs_corr for i in range(9))
