"""Exact ranked search: the best documents for each query by weighted words, with ball trees.

The score is an inner product of whole numbers: a word's weight in the query times its share in
the document. Each batch of documents forms a tree of balls (a centre and a radius around it).
No document in a ball can score more than the centre's product with the query plus the radius
times the query's length, so balls are visited best first and left out once that bound falls
below the scores already found. Bounds are rounded up and documents are scored in whole numbers,
so the result equals a search through everything.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.session import cut_lineage
from demandcast.sources.tables import read_table

# Bytes that separate words become spaces, A-Z lower case; all other bytes (0-9, a-z and non-ASCII) are word parts.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
LEAF_DOCS = 16
# Queries are searched in blocks; each block travels to all tasks, so its size is bounded.
BLOCK_WORDS = 1_000_000
SCALE, SATURATION, LENGTH_PART = 1_000_000_000, 8, 75


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class QueryBlock:
    """Queries as rows of word numbers and weights; ``items`` names them."""

    items: list[str]
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray  # whole numbers: weight of a word times its occurrences in the query

    def __post_init__(self) -> None:
        self.lengths = np.sqrt(np.add.reduceat(self.weights.astype("f8") ** 2, self.starts))
        self.ends = np.r_[self.starts[1:], len(self.terms)]


@dataclass
class Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[Ball, ...] = ()


class BallTree:
    """Tree of balls over sparse rows: ``rows[k]`` has words ``terms`` and values from ``starts[k]`` on."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.starts, self.ends = starts, np.r_[starts[1:], len(terms)]
        self.terms, self.values, self.n_terms = terms, values, n_terms
        self.norms = np.add.reduceat(values.astype("f8") ** 2, starts)
        self.root = self.ball(np.arange(len(starts)))

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all entries of ``rows``, one row after another, and where each row begins."""
        sizes = self.ends[rows] - self.starts[rows]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[rows] - begins, sizes) + np.arange(sizes.sum()), begins

    def distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distances of rows from a point."""
        places, begins = self.entries(rows)
        products = np.add.reduceat(self.values[places] * point[self.terms[places]], begins)
        return np.maximum(self.norms[rows] - 2 * products + point @ point, 0.0)

    def point(self, row: int) -> np.ndarray:
        out = np.zeros(self.n_terms)
        own = slice(self.starts[row], self.ends[row])
        out[self.terms[own]] = self.values[own]
        return out

    def ball(self, rows: np.ndarray) -> Ball:
        places, _ = self.entries(rows)
        centre = np.bincount(self.terms[places], self.values[places], self.n_terms) / len(rows)
        away = self.distances(rows, centre)
        # Differences of large squares lose digits: the slack covers what they may have lost.
        slack = 1e-9 * (self.norms[rows].max() + centre @ centre)
        out = Ball(rows, centre, math.sqrt(away.max() + slack))
        if len(rows) > LEAF_DOCS:
            one = self.point(rows[away.argmax()])
            from_one = self.distances(rows, one)
            nearer = from_one - self.distances(rows, self.point(rows[from_one.argmax()]))
            order = np.argsort(nearer, kind="stable")
            half = int(np.clip((nearer < 0).sum(), len(rows) // 4, len(rows) - len(rows) // 4))
            out.parts = (self.ball(rows[order[:half]]), self.ball(rows[order[half:]]))
        return out


def bounds(ball: Ball, block: QueryBlock) -> np.ndarray:
    """For each query, a score that no row of the ball exceeds."""
    products = np.add.reduceat(ball.centre[block.terms] * block.weights, block.starts)
    return (products + ball.radius * block.lengths) * (1 + 1e-9) + 1


def search(tree: BallTree, doc_ids: np.ndarray, block: QueryBlock, top: int,
           best: list[list[tuple[int, int]]]) -> None:
    """Merge the tree's documents into ``best``: per query a heap of its ``top`` (score, -doc_id)."""
    at_root = bounds(tree.root, block)
    query = np.zeros(tree.n_terms, "i8")
    for q in range(len(block.items)):
        found = best[q]
        if len(found) == top and at_root[q] < found[0][0]:
            continue
        own = slice(block.starts[q], block.ends[q])
        terms, weights = block.terms[own], block.weights[own]
        query[terms] = weights
        waiting, number = [(-at_root[q], 0, tree.root)], 0
        while waiting:
            limit, _, ball = heapq.heappop(waiting)
            if len(found) == top and -limit < found[0][0]:
                break
            for part in ball.parts:
                bound = (part.centre[terms] @ weights + part.radius * block.lengths[q]) * (1 + 1e-9) + 1
                if len(found) < top or bound >= found[0][0]:
                    number += 1
                    heapq.heappush(waiting, (-bound, number, part))
            if not ball.parts:
                places, begins = tree.entries(ball.rows)
                scores = np.add.reduceat(tree.values[places] * query[tree.terms[places]], begins)
                good = scores > 0 if len(found) < top else scores >= found[0][0]
                for score, doc_id in zip(scores[good].tolist(), doc_ids[ball.rows[good]].tolist()):
                    if score <= 0:
                        continue
                    if len(found) < top:
                        heapq.heappush(found, (score, -doc_id))
                    elif (score, -doc_id) > found[0]:
                        heapq.heapreplace(found, (score, -doc_id))
        query[terms] = 0


def query_blocks(items: DataFrame) -> Iterator[list[tuple[str, Counter]]]:
    """Queries (id, word counts) in blocks of at most BLOCK_WORDS different words, or one query."""
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        counts = Counter(words(text))
        if not counts:
            continue
        if block and size + len(counts) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item_id, counts))
        size += len(counts)
    if block:
        yield block


def word_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_words`` (of the whole text) and numbers and counts of its words from the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, offsets, terms, counts = [], [0], [], []
            for text in batch.column(1):
                own = words(text.as_py())
                found = Counter(own)
                for word in found.keys() & vocabulary.keys():
                    terms.append(vocabulary[word])
                    counts.append(found[word])
                n_words.append(len(own))
                offsets.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
                     for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), *lists],
                                             names=["doc_id", "n_words", "terms", "counts"])

    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, n_words long, terms array<int>, counts array<int>"))


def rank_block(docs: DataFrame, queries: list[tuple[str, Counter]], top: int) -> DataFrame:
    """The best documents of a block of queries: ``item_id``, ``rank``, ``doc_id``, ``score``."""
    vocabulary: dict[bytes, int] = {}
    for _, counts in queries:
        for word in counts:
            vocabulary.setdefault(word, len(vocabulary))
    vectors = cut_lineage(word_vectors(docs, vocabulary))
    n_docs, n_words = vectors.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), "i8")
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n  # one row per word of the queries
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], "i8")
    sizes = [len(counts) for _, counts in queries]
    terms = np.array([vocabulary[word] for _, counts in queries for word in counts])
    times = np.array([n for _, counts in queries for n in counts.values()], "i8")
    block = QueryBlock([item for item, _ in queries], np.cumsum(sizes) - sizes, terms, rarity[terms] * times)
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def ranked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in block.items]
        for frame in frames:
            frame = frame[frame["terms"].map(len) > 0]
            if not len(frame):
                continue
            sizes = frame["terms"].map(len).to_numpy()
            counts = np.concatenate(frame["counts"].tolist()).astype("i8")
            length = frame["n_words"].to_numpy("i8") * LENGTH_PART * n_docs // n_words + 100 - LENGTH_PART
            values = SCALE * counts // (1000 * counts + SATURATION * np.repeat(length, sizes))
            tree = BallTree(np.cumsum(sizes) - sizes, np.concatenate(frame["terms"].tolist()), values, len(holding))
            search(tree, frame["doc_id"].to_numpy("i8"), block, top, best)
        yield pd.DataFrame([(q, -doc_id, score) for q, found in enumerate(best) for score, doc_id in found],
                           columns=["query", "doc_id", "score"])

    # Each task returns at most ``top`` rows per query, and Spark cuts them again before they meet.
    found = vectors.where(F.size("terms") > 0).mapInPandas(ranked, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = docs.sparkSession.createDataFrame(list(enumerate(block.items)), "query int, item_id string")
    return cut_lineage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                       .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``, ``items`` has
    ``item_id`` and ``text``; other columns are ignored. Equal scores are ranked
    by ``doc_id``. Null and empty texts have no words: such documents count
    nowhere and such queries return no rows. Repeated query rows count once;
    documents without a ``doc_id`` are left out.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    for queries in query_blocks(items.select(F.col("item_id").cast("string"), "text").distinct()):
        out = out.union(rank_block(docs, queries, top))
    return out


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), top=10)
