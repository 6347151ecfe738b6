"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within a few bits of each other agree closely on at least one
part of any division of the bits. The search divides the 64 bits into parts,
gives each part its own distance limit and looks fingerprints up by the parts'
values, each changed in as many bits as its limit allows. The limits add up so
that no pair within the total distance is missed, whatever the parts are; the
parts and limits only decide how much work that takes. They are chosen for the
least expected work: correlated bits share a part, and a dynamic programme deals
out the limits by the estimated number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.components import component_labels
from demandcast.session import cut_lineage
from demandcast.sources.tables import read_table

BITS = 64
# Work of comparing one candidate, as a share of that of one looked-up row.
COMPARE_COST = 0.02


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 hashes (seed 42) of the word shingles of a text, A-Z lower-cased."""
    words = text.lower().split()
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    return [xxhash.xxh64_intdigest(joined[start:end], 42)
            for start, end in zip(starts, ends[shingle_words - 1:].tolist())]


def majority_bits(hashes: list[int]) -> int:
    """The bits that are set in more than half of the hashes."""
    values = np.array(hashes, dtype="<u8")
    counts = np.unpackbits(values.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * counts > len(values), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every document; no words: 0."""
    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [majority_bits(shingle_hashes(text or b"", shingle_words)) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"),
                                "fingerprint": np.array(found, dtype="u8").view("i8")})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInPandas(compute, "doc_id long, fingerprint long"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits in how many both are set."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for frame in frames:
            raw = frame["fingerprint"].to_numpy("<i8").view("u1").reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype("f4")
            total += bits.T @ bits
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "both": total.ravel().astype("i8")})

    sums = prints.select("fingerprint").mapInPandas(count, "i int, j int, both long")
    together = np.zeros((BITS, BITS))
    for row in sums.groupBy("i", "j").agg(F.sum("both").alias("both")).collect():  # 64 x 64 rows
        together[row["i"], row["j"]] = row["both"]
    return prints.count(), together


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into parts of even width, correlated bits together."""
    free, groups = set(range(BITS)), []
    strength = np.abs(correlation) - np.eye(BITS)
    for k in range(parts):
        group = [max(free, key=lambda bit: strength[bit, list(free)].max())]
        free.discard(group[0])
        while len(group) < (BITS + k) // parts:
            nearest = max(free, key=lambda bit: strength[bit, group].sum())
            group.append(nearest)
            free.discard(nearest)
        groups.append(sorted(group))
    return groups


def deal_limits(costs: np.ndarray, total: int) -> tuple[float, list[int]]:
    """Distance limits of the parts, from -1 (part unused), that add up to ``total`` at the least cost.

    ``costs[k, t + 1]`` is the cost of part k with limit t.
    """
    best = {0: (0.0, [])}
    for row in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, limits) in best.items():
            for limit, more in enumerate(row, start=-1):
                if spent + limit not in after or cost + more < after[spent + limit][0]:
                    after[spent + limit] = (cost + more, [*limits, limit])
        best = after
    return best[total]


def search_plan(n: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their distance limits, for the least expected work.

    Two fingerprints within ``distance`` bits are within its limit in at least
    one part, because the limits add up to distance - parts + 1.
    """
    n = max(n, 1)  # an empty table must not make all plans look equally cheap
    share = together.diagonal() / n
    spread = np.sqrt(np.maximum(np.outer(share * (1 - share), share * (1 - share)), 1e-12))
    correlation = (together / n - np.outer(share, share)) / spread
    differ = 2 * share * (1 - share)
    plans = []
    for parts in range(2, distance + 2):
        groups = group_bits(correlation, parts)
        costs = np.zeros((parts, distance + 2))
        for k, group in enumerate(groups):
            chance = np.zeros(len(group) + 1)  # of so many differing bits within the part
            chance[0] = 1.0
            for bit in group:
                chance[1:] = chance[1:] * (1 - differ[bit]) + chance[:-1] * differ[bit]
                chance[0] *= 1 - differ[bit]
            for limit in range(distance + 1):
                lookups = sum(comb(len(group), flips) for flips in range(limit + 1))
                costs[k, limit + 1] = n * (1 + lookups) + COMPARE_COST * n * n * chance[:limit + 1].sum()
        cost, limits = deal_limits(costs, distance - parts + 1)
        plans.append((cost, parts, [(g, t) for g, t in zip(groups, limits) if t >= 0]))
    return min(plans)[2]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _keyed(prints: DataFrame, keys: list[tuple[int, int, int]]) -> DataFrame:
    """One row per fingerprint and key: its bits under a part's mask, with some flipped."""
    listed = F.array(*[F.struct(F.lit(part).alias("part"), F.lit(mask).alias("mask"), F.lit(flip).alias("flip"))
                       for part, mask, flip in keys])
    value = F.col("key.mask").bitwiseAND(F.col("fingerprint")).bitwiseXOR(F.col("key.flip"))
    return (prints.withColumn("key", F.explode(listed))
            .select(F.col("key.part").alias("part"), value.alias("value"), *prints.columns))


def _near(a: str, b: str, distance: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits, directly or through others.

    ``prints`` is a stored table of distinct fingerprints with ``node`` and
    ``copies``. Within a part's value, fingerprints near the most copied one
    are linked to it alone, so that a large group of near copies is a star and
    not all of its pairs; the search then reports only pairs that these stars
    leave apart.
    """
    plan = search_plan(*bit_statistics(prints), distance)
    own = [(k, _signed(bits), 0) for k, (bits, _) in enumerate(plan)]
    flipped = [(k, _signed(bits), _signed(flips)) for k, (bits, limit) in enumerate(plan)
               for n in range(limit + 1) for flips in combinations(bits, n)]
    index = _keyed(prints, own)
    centre = F.max(F.struct("copies", "fingerprint", "node"))
    stars = (index.join(index.groupBy("part", "value").agg(centre.alias("centre")), ["part", "value"])
             .where((F.col("node") != F.col("centre.node")) & _near("fingerprint", "centre.fingerprint", distance))
             .select("node", "centre.node").toDF("a", "b"))
    stars = component_labels(stars)
    grouped = cut_lineage(prints.join(stars, "node", "left")
                          .select("fingerprint", F.coalesce("component", "node").alias("node")))
    left, right = _keyed(grouped, flipped).alias("l"), _keyed(grouped, own).alias("r")
    pairs = left.join(right, (F.col("l.part") == F.col("r.part")) & (F.col("l.value") == F.col("r.value"))
                      & (F.col("l.node") < F.col("r.node")) & _near("l.fingerprint", "r.fingerprint", distance))
    return stars.toDF("a", "b").union(pairs.select("l.node", "r.node"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` of its group. Null
    texts and texts without words have fingerprint zero and form a group. A
    shorter text than ``shingle_words`` is one shingle. Rows without a
    ``doc_id`` join the group of their fingerprint but never name one. Other
    columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint")
                           .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    labels = component_labels(fingerprint_links(distinct.where("node IS NOT NULL"), distance))
    groups = (distinct.join(labels, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest ``doc_id``.

    All columns stay. Rows that share a ``doc_id`` count as one document; rows
    without one are kept.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words, distance)
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus by four-word shingles and four differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, distance=4)
