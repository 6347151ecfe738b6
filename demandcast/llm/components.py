"""Connected components of a link table, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import cut_lineage


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Point neighbours at the smallest node they share.

    ``upward``: each node's larger neighbours get the smallest node around it;
    otherwise its smaller neighbours and the node itself do.
    """
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if upward:
        ends = ends.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = (ends.groupBy("node").agg(F.min("other").alias("least"))
             .select("node", F.least("node", "least").alias("least")))
    if upward:
        moved = ends.where(F.col("other") > F.col("node")).join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        return moved.where(F.col("a") != F.col("b"))  # at most one for each link
    moved = ends.join(least, "node").select(F.explode(F.array("other", "node")).alias("a"), F.col("least").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has either larger neighbours only or a single, smaller one."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    ends = ends.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    around = ends.groupBy("node").agg(F.min("other").alias("least"), F.max("other").alias("most"))
    return around.where("least < node AND least < most").count() == 0


def component_labels(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of numbers, in any order, repeated or not; links
    with a null end and of a node to itself are ignored. Returns ``node`` and
    ``component``, one row per node of a component of two or more. Alternates
    two star contractions until each component is a star around its smallest
    node, which takes about log(n) rounds; each round is stored in the shared
    checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")))
    while not _settled(links):
        links = cut_lineage(_star(_star(links, upward=True), upward=False))
    roots = links.select(F.col("b").alias("a"), "b")
    return links.union(roots).distinct().toDF("node", "component")
