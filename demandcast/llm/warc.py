"""Fixity audit of web archive replicas by hash trees.

An index holds place and hash of every record of an archive file. The hashes of a range of consecutive
records make the hash of the range, those of neighbouring ranges the hash of a larger one, up to one root
per file. Two replicas are compared from the roots down: only within ranges that differ are smaller ranges
looked at, so intact files cost one comparison.

A range ends behind a record whose id meets a condition, not after so many bytes. So a lost or longer record
changes its own ranges only, and those behind it still match, though all of them have moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import cut_lineage


def warc_records(pages: DataFrame, archives: int) -> DataFrame:
    """Pages as records of ``archives`` WARC files: ``archive``, ``page_id``, ``record``.

    Null addresses and pages give empty fields.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    return pages.select(F.pmod(F.xxhash64("page_id"), F.lit(archives)).alias("archive"), "page_id",
                        F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"))


def record_index(records: DataFrame) -> DataFrame:
    """``archive``, ``page_id``, ``offset`` and ``hash`` of every record, the records of a file in order of ``page_id``.

    Only lengths and hashes are shuffled, never the records. A null record has no bytes and the hash ''.
    """
    narrow = records.select("archive", "page_id", F.coalesce(F.octet_length("record"), F.lit(0)).alias("length"),
                            F.coalesce(F.sha2("record", 256), F.lit("")).alias("hash"))
    before = Window.partitionBy("archive").orderBy("page_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return narrow.select("archive", "page_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "hash")


def hash_tree(index: DataFrame, widths: list[int]) -> tuple[DataFrame, list[DataFrame]]:
    """The index with the number of each record's smallest range (``node``), and the tree, smallest ranges first.

    A range of a level holds ``widths[level]`` records on average; each width divides the next, so ranges
    nest. A level has ``archive``, ``node``, ``parent`` and ``hash``; the last one has a root per archive.
    """
    before = Window.partitionBy("archive").orderBy("offset", "page_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    ends = lambda width: F.when(F.pmod(F.xxhash64("page_id"), F.lit(width)) == 0, 1).otherwise(0)
    nodes = [f"node_{level}" for level in range(len(widths))]
    placed = cut_lineage(index.select("*", *[F.coalesce(F.sum(ends(width)).over(before), F.lit(0)).alias(node)
                                             for width, node in zip(widths, nodes)]))
    below, place, tree = placed, F.struct("offset", "page_id", "hash"), []
    for level, node in enumerate([*nodes, None]):
        above = nodes[level + 1:]
        number = F.col(node) if node else F.lit(0)
        ordered = F.transform(F.array_sort(F.collect_list(place)), lambda child: child["hash"])
        below = cut_lineage(below.groupBy("archive", number.cast("long").alias("node"), *above)
                            .agg(F.sha2(F.array_join(ordered, ","), 256).alias("hash")))
        tree.append(below.select("archive", "node", (F.col(above[0]) if above else F.lit(0)).cast("long").alias("parent"), "hash"))
        place = F.struct("node", "hash")
    return placed.select("archive", "page_id", "offset", "hash", F.col(nodes[0]).cast("long").alias("node")), tree


def unmatched(sides: list[DataFrame]) -> list[DataFrame]:
    """The ranges of either side whose hash the other has more or less often in the same archive."""
    signed = [side.select("archive", "hash", F.lit(sign).alias("sign")) for side, sign in zip(sides, (1, -1))]
    uneven = cut_lineage(signed[0].unionByName(signed[1]).groupBy("archive", "hash").agg(F.sum("sign").alias("more"))
                         .where("more <> 0").select("archive", "hash"))
    return [side.join(uneven, ["archive", "hash"], "left_semi") for side in sides]


def differing_records(sides: list[DataFrame]) -> DataFrame:
    """Records that only one side has; two with the same archive and id, one from each side, are one changed record."""
    both = sides[0].withColumn("side", F.lit("a")).unionByName(sides[1].withColumn("side", F.lit("b")))
    copy = F.row_number().over(Window.partitionBy("archive", "page_id", "hash", "side").orderBy("offset"))
    alone = (both.withColumn("copy", copy).groupBy("archive", "page_id", "hash", "copy")
             .agg(F.count("*").alias("sides"), F.min("side").alias("side"), F.min("offset").alias("offset")).where("sides = 1"))
    turn = F.row_number().over(Window.partitionBy("archive", "page_id", "side").orderBy("offset", "hash"))
    value = lambda column, side: F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{column}_{side}")
    return (alone.withColumn("turn", turn).groupBy("archive", "page_id", "turn")
            .agg(*[value(column, side) for column in ("offset", "hash") for side in "ab"]).drop("turn"))


def audit_replicas(one: DataFrame, other: DataFrame, leaf_records: int = 64, fanout: int = 16) -> DataFrame:
    """Records in which two replicas of the same archives differ, given the index of each.

    An index has ``archive``, ``page_id``, ``offset`` and ``hash``; other columns are ignored. Returns
    ``archive``, ``page_id``, ``status`` (``changed``, ``missing`` from the second or ``extra`` in it), and both
    offsets and hashes. Records that only moved are not reported. Equal replicas, empty ones too, give no rows.
    """
    indexes = [side.select("archive", "page_id", "offset", "hash") for side in (one, other)]
    largest = indexes[0].groupBy("archive").count().agg(F.max("count")).first()[0] or 0
    widths = [leaf_records]
    while widths[-1] * fanout < largest:
        widths.append(widths[-1] * fanout)
    placed, trees = zip(*[hash_tree(index, widths) for index in indexes])
    suspects = unmatched([tree[-1] for tree in trees])
    inside = lambda rows, parents, key: rows.join(parents.select("archive", F.col("node").alias(key)), ["archive", key], "left_semi")
    for level in range(len(widths) - 1, -1, -1):
        suspects = unmatched([inside(tree[level], above, "parent") for tree, above in zip(trees, suspects)])
    found = differing_records([inside(rows, above, "node").drop("node") for rows, above in zip(placed, suspects)])
    status = F.when(F.col("hash_b").isNull(), "missing").when(F.col("hash_a").isNull(), "extra").otherwise("changed")
    return found.select("archive", "page_id", status.alias("status"), "offset_a", "offset_b", "hash_a", "hash_b")
