"""Links within crowded bands against a comparison of all pairs, on small sets built here."""

from __future__ import annotations

import numpy as np

from demandcast.llm import band_links as bl
from demandcast.llm import components
from demandcast.llm.components import component_labels
from demandcast.llm.minhash import mixed, parity_sketches


def test_a_crowded_band_loses_no_similar_pair(spark, monkeypatch):
    """Most of the 150 similar pairs meet no centre of their only band; they are linked all the same."""
    monkeypatch.setattr(bl, "LARGE_BAND", 40)
    random = np.random.default_rng(8)
    sets = []
    for _ in range(150):
        own = mixed(random.integers(1, 2 ** 62, 101).astype("u8"))
        sets += [own[:100], own[1:]]
    sketch = parity_sketches(np.concatenate(sets), np.repeat(np.arange(300), 100), 300)
    sketches = spark.createDataFrame([(k, 100, row.tolist()) for k, row in enumerate(sketch)],
                                     "node long, size long, sketch array<long>").cache()
    shared = spark.createDataFrame([(1, k) for k in range(300)], "value long, node long").cache()
    links = bl.band_links(shared, sketches, 0.85, lambda pairs: pairs.where("a div 2 = b div 2"))
    found = {(r["node"], r["component"]) for r in component_labels(links).collect()}
    assert found == {(k, k - k % 2) for k in range(300)}


def test_finished_groups_take_no_further_round(spark, monkeypatch):
    """Links to the smallest member are labelled as they are; others are contracted first."""
    chain = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (9, 8), (8, 8), (None, 5)], "a long, b long")
    expected = {(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)}
    assert {tuple(r) for r in component_labels(chain).collect()} == expected
    monkeypatch.delattr(components, "_star")
    stars = spark.createDataFrame([(1, 2), (3, 1), (1, 3), (4, 1), (9, 8)], "a long, b long")
    assert {tuple(r) for r in component_labels(stars).collect()} == expected
