"""The hash-tree manifest against a plain recomputation, on small tables with odd rows built here."""

from __future__ import annotations

from hashlib import sha256
from itertools import chain, groupby

import pytest
from pyspark.sql import functions as F

from demandcast.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climb(hashes: list[str]) -> tuple[str, list[list[str]]]:
    """The last hash over a list, and for every place the siblings on its way up."""
    proofs, spans = [[] for _ in hashes], [[k] for k in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(k, min(k + 16, len(hashes))) for k in range(0, len(hashes), 16)]
        for run in runs:
            for k in run:
                for place in spans[k]:
                    proofs[place] += [hashes[other] for other in run if other != k]
        spans = [list(chain(*(spans[k] for k in run))) for run in runs]
        hashes = [digest(*(hashes[k] for k in run)) for run in runs]
    return hashes[0], proofs


def expected(rows):
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(own) for _, own in groupby(order, key=lambda r: r[1])]
    trees = [climb([leaf(r) for r in own]) for own in groups]
    root, above = climb([subroot for subroot, _ in trees])
    return sorted((str(r[0]), leaf(r), subroot, root, digest(*own_proof, *upper))
                  for own, (subroot, proofs), upper in zip(groups, trees, above)
                  for r, own_proof in zip(own, proofs))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {"a": 300, "b": 1, None: 16, "é": 33},
                                   {f"s{k}": 1 + k % 3 for k in range(40)}])
def test_proofs_equal_a_plain_recomputation(spark, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 7
            rows.append((n % 1009, source, [None, "", "Some Text é", "x" * (n % 90)][n % 4]))
    rows += [rows[0], (None, rows[0][1], "no key")] if len(rows) > 100 else []
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, leaf string")
    table = table.withColumn("copy", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    built = manifest.build_manifest(table, "doc_id", "source", FIELDS, {"text": "copy"})
    found = manifest.check_rows(built).collect()
    assert sorted((str(r["key"]), r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == expected(rows)
    texts = {r[0]: r[2] for r in rows}
    for r in found:
        same = r["key"] is None or r["key"] % 2 or (texts[r["key"]] or "") == (texts[r["key"]] or "").upper()
        assert r["verified"] == bool(same) == (r["folded_root"] == r["root"])


def test_empty_table_has_no_root(spark):
    table = spark.createDataFrame([], "doc_id long, source string, text string")
    built = manifest.build_manifest(table, "doc_id", "source", FIELDS)
    assert built.root is None and manifest.check_rows(built).count() == 0
