"""Hash-tree manifest of a table: proves row by row that a copy still holds what was recorded.

Every row is a leaf. The leaves of a group, in the order of their key, are hashed in runs of
RUN up to one hash per group, and those of the groups, in order, up to one root. Each level is
stored as rows that name their parent, so a recursive query can climb from the leaves to the
root: on its way it puts the received row's hash in the place of the recorded one, hashes each
run anew and collects the siblings that prove the leaf. Leaves of one run have the same siblings
above it, so they climb together as one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import cut_lineage

RUN = 16  # hashes that become one
DIGITS = 64  # of a hash in hexadecimal
TOP = 32  # levels from here on belong to the tree over the groups
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb(bundle, folded, siblings, subroot, parent, place) AS (
  SELECT bundle, folded, siblings, subroot, parent, place FROM {bundles}
  UNION ALL
  SELECT c.bundle,
         transform(c.folded, h -> sha2(overlay(n.children PLACING h FROM c.place * 64 + 1), 256)),
         concat(c.siblings, left(n.children, c.place * 64), substring(n.children, c.place * 64 + 65)),
         CASE WHEN n.joins_groups THEN substring(n.children, c.place * 64 + 1, 64) ELSE c.subroot END,
         n.parent, n.place
  FROM climb c JOIN {nodes} n ON c.parent = n.node)
SELECT bundle, folded, siblings, subroot FROM climb WHERE parent IS NULL
"""


@dataclass
class Manifest:
    """Runs of leaves (``bundles``), the ``nodes`` above them and the ``root`` (None for an empty table)."""

    bundles: DataFrame
    nodes: DataFrame
    root: str | None


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Store the rows sorted and add ``part`` (of the sorted table) and ``number``, from 0 without gaps.

    Sorting deals rows out by range, so no task holds more than its share, whatever the groups are.
    """
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("number", F.monotonically_increasing_id())
                         .withColumn("part", F.shiftright("number", 33)))
    # One row per partition of the sorted table.
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (placed.groupBy("part").agg(F.count("*").alias("size"))
             .select("part", (F.coalesce(before, F.lit(0)) - F.shiftleft("part", 33)).alias("shift")))
    return (placed.join(F.broadcast(parts), "part")
            .withColumn("number", F.col("number") + F.col("shift")).drop("shift"))


def _link(level: int, top: bool) -> tuple[Column, Column]:
    """Parent node and place in it of a node of a level, whose first leaf is ``at`` in its group of ``size``."""
    wide = RUN ** (level + 1)
    own = F.lit((level + 1 + TOP * top) << 56) + F.col("start") + F.col("at") - F.col("at") % wide
    over = F.lit((TOP + 1) << 56) + F.col("rank") - F.col("rank") % RUN
    finished = F.col("size") <= RUN ** level
    joined = F.lit(None).cast("long") if top else F.when(F.col("groups") > 1, over)
    return (F.when(finished, joined).otherwise(own),
            F.when(finished, F.col("rank") % RUN).otherwise(F.floor(F.col("at") / RUN ** level) % RUN).cast("int"))


KEYS = ["start", "size", "rank", "groups"]


def _levels(below: DataFrame, largest: int, top: bool) -> tuple[list[DataFrame], list[DataFrame]]:
    """Node rows of all levels over ``below`` (KEYS, ``at``, ``hash``), and the last hash of each group."""
    nodes, finished, level = [], [below.where("size = 1")], 0
    while RUN ** level < largest:
        level += 1
        run = F.array_sort(F.collect_list(F.struct("at", "hash")))
        grown = cut_lineage(
            below.where(F.col("size") > RUN ** (level - 1))
            .groupBy(*KEYS, (F.col("at") - F.col("at") % RUN ** level).alias("at"))
            .agg(F.array_join(F.transform(run, lambda child: child["hash"]), "").alias("children"))
            .withColumn("hash", F.sha2("children", 256)))
        parent, place = _link(level, top)
        node = F.lit((level + TOP * top) << 56) + F.col("start") + F.col("at")
        nodes.append(grown.select(node.alias("node"), parent.alias("parent"), place.alias("place"), "children",
                                  F.lit(top and level == 1).alias("joins_groups")))
        below = grown.select(*KEYS, "at", "hash")
        finished.append(below.where(F.col("size").between(RUN ** (level - 1) + 1, RUN ** level)))
    return nodes, finished


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for table in others:
        first = first.union(table)
    return first


def build_manifest(rows: DataFrame, key: str, group: str, fields: list[str],
                   received: dict[str, str] | None = None) -> Manifest:
    """Hash tree over ``fields`` of all rows, ordered by ``key`` within each ``group``.

    ``received`` names, for some fields, the columns that hold a copy's values
    of the same rows; the copy's hashes are kept beside the leaves for
    ``check_rows``. A null group comes first, others follow in the order of
    their bytes. Rows with equal keys are ordered by their hashes. Columns that
    are not named are ignored.
    """
    received = received or {}
    leaves = rows.select(
        F.col(key).alias("key"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
        row_hash([F.col(f) for f in fields]).alias("leaf"),
        row_hash([F.col(received.get(f, f)) for f in fields]).alias("received"))
    leaves = cut_lineage(leaves)  # Spark reads them twice to sort them
    leaves = numbered(leaves, ["group", "key", "leaf", "received"])
    # At most one row per group and partition: a large group is spread over many of them.
    spans = cut_lineage(leaves.groupBy("part", "group").agg(F.min("number").alias("start"), F.count("*").alias("size")))
    groups = spans.groupBy("group").agg(F.min("start").alias("start"), F.sum("size").alias("size"))
    groups = cut_lineage(numbered(groups, ["start"]).select("group", "start", "size", F.col("number").alias("rank")))
    n_groups, largest = groups.agg(F.count("*"), F.max("size")).first()
    spans = spans.select("part", "group").join(groups, "group").withColumn("groups", F.lit(n_groups))
    at = F.col("number") - F.col("start")
    bundles = cut_lineage(
        leaves.join(spans, ["part", "group"]).withColumn("at", at)
        .groupBy(*KEYS, (at - at % RUN).alias("first"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "key", "leaf", "received"))).alias("leaves"))
        .withColumnRenamed("first", "at"))
    below = bundles.select(*KEYS, F.explode("leaves").alias("one")).select(
        *KEYS, F.col("one.at").alias("at"), F.col("one.leaf").alias("hash"))
    nodes, subroots = _levels(below, largest or 0, top=False)
    over = _union(subroots).select(F.lit(0).cast("long").alias("start"), F.col("groups").alias("size"), F.lit(0).cast("long").alias("rank"),
                                   F.lit(1).cast("long").alias("groups"), F.col("rank").alias("at"), "hash")
    top_nodes, roots = _levels(cut_lineage(over), n_groups, top=True)
    root = _union(roots).select("hash").first()
    schema = "node long, parent long, place int, children string, joins_groups boolean"
    nodes = _union([rows.sparkSession.createDataFrame([], schema), *nodes, *top_nodes])
    return Manifest(bundles, nodes, root and root[0])


def check_rows(manifest: Manifest) -> DataFrame:
    """Recompute the root from each received row and its recorded siblings.

    Returns per row ``key``, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (hash of its siblings, level by level), ``folded_root`` and
    ``verified``: whether that equals the root. An empty table gives no rows.
    """
    spark = manifest.bundles.sparkSession
    alone = F.col("size") == 1
    parent, place = _link(1, top=False)
    own_parent, own_place = _link(0, top=False)
    children = F.array_join(F.transform("leaves", lambda one: one["leaf"]), "")
    run = F.transform("leaves", lambda one: F.sha2(F.overlay(
        "children", one["received"], ((one["at"] - F.col("at")) * DIGITS + 1).cast("int")), 256))
    bundles = manifest.bundles.withColumn("children", children).withColumn("bundle", F.col("start") + F.col("at"))
    start = bundles.select(
        "bundle", F.when(alone, F.transform("leaves", lambda one: one["received"])).otherwise(run).alias("folded"),
        F.lit("").alias("siblings"), F.lit(None).cast("string").alias("subroot"),
        F.when(alone, own_parent).otherwise(parent).alias("parent"), F.when(alone, own_place).otherwise(place).alias("place"))
    limit = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")  # a row per run and level, so as many as the table needs
    try:
        climbed = cut_lineage(spark.sql(CLIMB, bundles=start, nodes=manifest.nodes))
    finally:
        spark.conf.unset(ROW_LIMIT) if limit is None else spark.conf.set(ROW_LIMIT, limit)
    before = (F.col("place") * DIGITS).cast("int")
    others = F.concat(F.substring("children", F.lit(1), before), F.substring("children", before + DIGITS + 1, F.length("children")))
    return (bundles.select("bundle", "children", "leaves").join(climbed, "bundle")
            .select("children", "siblings", "subroot", F.posexplode(F.arrays_zip("leaves", "folded")).alias("place", "one"))
            .select(F.col("one.leaves.key").alias("key"), F.col("one.leaves.leaf").alias("leaf"),
                    F.coalesce("subroot", F.lit(manifest.root)).alias("subroot"), F.lit(manifest.root).alias("root"),
                    F.sha2(F.concat(others, "siblings"), 256).alias("proof_sha256"),
                    F.col("one.folded").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
