"""Links between similar sets that share a band of minimum hashes, without comparing all pairs of a band."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.components import component_labels
from demandcast.llm.minhash import PARITY_BITS
from demandcast.session import cut_lineage

CENTRE_TURNS = 3
DRAWS = 3  # centres of a band in each turn but the first
MARGIN = 5.0  # standard deviations by which two sketches may differ more than those of sets at the limit
# The comparisons of a band with more unlinked members than this are dealt to several tasks.
LARGE_BAND = 1_000


def shared_bands(banded: DataFrame, broadcast_rows: int) -> DataFrame:
    """Stored rows of ``banded`` (``node``, ``value``) whose value several nodes have.

    The values are broadcast if they are no more than ``broadcast_rows``.
    """
    several = cut_lineage(banded.groupBy("value").agg(F.min("node").alias("least"), F.max("node").alias("most"))
                          .where("least < most").select("value"))
    if several.count() <= broadcast_rows:
        several = F.broadcast(several)
    return cut_lineage(banded.join(several, "value").select("value", "node").distinct())


def near(one: str, other: str, similarity: float) -> Column:
    """Whether two sets may be similar, by their sizes and by the parity bits in which their sketches differ.

    ``one`` and ``other`` name structs or tables with ``size`` and ``sketch``. Sketches never differ in
    more bits than there are unshared elements, and those of large sets in fewer, as elements meet on a bit.
    """
    sizes = F.col(f"{one}.size"), F.col(f"{other}.size")
    unshared = (sizes[0] + sizes[1]) * ((1 - similarity) / (1 + similarity))  # at the limit
    even = F.exp(unshared * (-2 / PARITY_BITS))
    variance = F.greatest((1 - even * even) * (PARITY_BITS / 4) - unshared * even * even, F.lit(0.0))
    odd = sum((F.bit_count(F.col(f"{one}.sketch")[k].bitwiseXOR(F.col(f"{other}.sketch")[k]))
               for k in range(PARITY_BITS // 64)), F.lit(0))
    return ((F.least(*sizes) >= F.greatest(*sizes) * similarity)
            & (odd <= F.least(unshared + 1e-3, (1 - even) * (PARITY_BITS / 2) + 1 + MARGIN * F.sqrt(variance))))


def band_links(shared: DataFrame, sketches: DataFrame, similarity: float,
               confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that join all similar nodes which share a band, directly or through others.

    ``shared`` (``value``, ``node``) and ``sketches`` (``node``, ``size``, ``sketch``)
    are stored tables; ``confirm`` returns those of the pairs ``a``, ``b`` that are similar.
    """
    links = shared.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    # Each turn draws centres for every band that still joins several groups. In the first turn a member
    # is compared with one centre only, the one with which it shares most bands; later with all it meets.
    for turn in range(CENTRE_TURNS + 1):
        grouped = cut_lineage(shared.join(component_labels(links), "node", "left")
                              .select("value", "node", F.coalesce("component", "node").alias("group")))
        member = F.struct("node", "group")
        drawn = [F.min_by(member, F.xxhash64("node", F.lit(turn * DRAWS + k))) for k in range(DRAWS)] if turn else [F.min(member)]
        several = (grouped.groupBy("value").agg(F.array_distinct(F.array(*drawn)).alias("centres"), F.min("group").alias("least"),
                                                F.max("group").alias("most"), F.count("*").alias("members"))
                   .where("least < most").drop("least", "most"))
        rest = cut_lineage(grouped.join(several, "value"))
        if turn == CENTRE_TURNS:
            break
        met = (rest.select("node", "group", F.explode("centres").alias("centre")).where("group <> centre.group")
               .groupBy("node", "centre.node").count().toDF("a", "b", "bands"))
        if not turn:
            met = met.groupBy("a").agg(F.max_by("b", F.struct("bands", -F.col("b"))).alias("b"))
        pairs = (met.join(sketches.select(F.col("node").alias("a"), F.struct("size", "sketch").alias("one")), "a")
                 .join(sketches.select(F.col("node").alias("b"), F.struct("size", "sketch").alias("two")), "b")
                 .where(near("one", "two", similarity)).select("a", "b"))
        links = cut_lineage(links.union(confirm(pairs)))
    # All pairs that are left: members of a band in different groups whose sketches are near, each pair
    # at the first band it shares. One side of a large band is dealt out, the other goes to every part.
    bands = rest.groupBy("node").agg(F.array_sort(F.collect_set("value")).alias("bands"))  # as many as a node has
    parts = F.ceil(F.col("members") / LARGE_BAND).cast("int")
    rest = cut_lineage(rest.join(bands, "node").join(sketches, "node")
                       .select("node", "group", "size", "sketch", "bands", "value", parts.alias("parts")))
    left = rest.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")).alias("l")
    right = rest.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("r")
    first = F.get(F.array_intersect("l.bands", "r.bands"), F.lit(0))
    pairs = (left.join(right, (F.col("l.value") == F.col("r.value")) & (F.col("l.part") == F.col("r.part"))
                       & (F.col("l.group") < F.col("r.group")) & near("l", "r", similarity) & (first == F.col("l.value")))
             .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")))
    return links.union(confirm(pairs))
