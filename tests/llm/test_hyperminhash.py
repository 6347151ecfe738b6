"""HyperMinHash groups against brute force, on small tables with odd rows built here."""

from __future__ import annotations

import re

import numpy as np
import pytest

from demandcast.llm import hyperminhash as hmh
from demandcast.llm.minhash import bucket_minima, mixed, substitutes


def shingles(text: str | None) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows):
    sets = [shingles(text) for _, text in rows]
    label = {doc_id: doc_id for doc_id, _ in rows}
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((label[rows[i][0]], label[rows[j][0]]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {doc_id: (len(s), label[doc_id]) for (doc_id, _), s in zip(rows, sets)}


@pytest.fixture(scope="module")
def rows():
    """Invented texts: chains of changed copies, exact copies, short, empty, null and one long text."""
    random = np.random.default_rng(5)
    words = [f"w{k}" for k in range(500)] + ["É", "日本", "Ünit"]
    out = [(1, None), (2, ""), (3, " \n\t"), (4, "two words"), (5, "Two  WORDS"), (6, "two words more")]
    for family in range(25):
        base = list(random.choice(words, int(random.integers(8, 400))))
        for copy in range(int(random.integers(1, 8))):
            out.append((100 + len(out), " ".join(base)))
            for _ in range(int(random.integers(0, 3))):
                base[int(random.integers(len(base)))] = f"new{len(out)}"
    return [*out, (7000, " ".join(random.choice(words, 60_000)))]


def test_groups_equal_brute_force(spark, rows):
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    found = hmh.near_duplicate_groups(table).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found) and len(found) == len(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "a b c d e f g h i j"
    table = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "other words here"), (9, text)],
                                  "doc_id long, text string")
    found = sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in hmh.near_duplicate_groups(table).collect())
    assert found == [("5", "5", True), ("5", "5", True), ("9", "5", False), ("None", "5", False), ("None", "None", True)]
    assert hmh.near_duplicate_groups(table.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("size", [8, 100, 5000])
def test_estimates_follow_the_similarity(size):
    random, order = np.random.default_rng(size), substitutes(hmh.REGISTERS)
    for shared in (0.0, 0.5, 0.9):
        both = int(size * shared)
        rows = []
        for _ in range(300):
            one = random.integers(0, 2 ** 63, 2 * size - both).astype("u8")
            for own in (one[:size], one[size - both:]):
                rows.append(hmh.registers(bucket_minima(mixed(own), np.zeros(len(own), "i8"), 1, hmh.REGISTERS, order))[0])
        same = np.mean([(a == b).mean() for a, b in zip(rows[::2], rows[1::2])])
        chance = hmh.chance_matches(np.array([size]), np.array([size]))[0]
        assert abs((same - chance) / (1 - chance) - both / (2 * size - both)) < 0.03
