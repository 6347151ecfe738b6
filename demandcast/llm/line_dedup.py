"""Near-duplicate lines across documents, by MinHash over character shingles.

Every distinct line of at least one shingle gets a MinHash signature, cut into bands; lines that
agree on a band are candidates. Only for those are texts and sketches gathered: sketches sort out
lines that are far from alike while pairs are joined, and the rest are compared exactly, by the
Jaccard similarity of their shingle sets. Links are joined up to groups, and one line of each
group stays in the corpus. Lines shorter than a shingle are grouped as exact copies; blank lines
separate paragraphs and always stay. Lines travel between machines as 64-bit hashes (XXH64; among
a billion distinct lines two share one by chance once in 37 corpora).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.band_links import band_links, shared_bands
from demandcast.llm.components import component_labels
from demandcast.llm.minhash import bucket_minima, list_column, mixed, parity_sketches, substitutes
from demandcast.session import cut_lineage
from demandcast.sources.tables import read_table

SHINGLE = 7  # characters
BANDS, ROWS = 12, 5  # lines 0.8 alike share a band in 99 of 100 cases
SEED = 42
# New lines are signed together up to about this size (characters and minima).
BATCH_SIZE = 1_000_000
# Bands and hashes of candidate lines are broadcast up to this many rows (8 bytes each).
BROADCAST_ROWS = 2_000_000


def shingle_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character shingles of UTF-8 lines, and the number of the line of each."""
    joined = b"".join(lines)
    first_bytes = (np.frombuffer(joined, "u1") & 0xC0) != 0x80
    begins = np.cumsum([0, *map(len, lines)])
    ends = np.r_[0, np.cumsum(first_bytes)][begins]  # in characters
    text = np.frombuffer(joined.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), "<u4")
    hashes = np.zeros(max(len(text) - SHINGLE + 1, 0), "u8")
    for k in range(SHINGLE):
        hashes = hashes * np.uint64(0x100000001B3) + text[k:k + len(hashes)]
    line_of = np.repeat(np.arange(len(lines)), np.diff(ends))[:len(hashes)]
    inside = np.arange(len(hashes)) + SHINGLE <= ends[1:][line_of]  # does not cross into the next line
    return mixed(hashes[inside]), line_of[inside]


def band_values(minima: np.ndarray) -> np.ndarray:
    """One number per band of ROWS minima; equal numbers mean equal bands."""
    value = np.tile(np.arange(BANDS, dtype="u8"), (len(minima), 1))
    for k in range(ROWS):
        value = mixed(value ^ minima.reshape(len(minima), BANDS, ROWS)[:, :, k])
    return value.view("i8")


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no``, ``line`` (its hash) and, for its first place in a batch, ``bands``.

    Blank lines are left out; lines shorter than a shingle have no bands.
    """
    order = substitutes(BANDS * ROWS)

    def signed(places: list[tuple], lines: list[bytes]) -> pa.RecordBatch:
        doc_ids, line_nos, numbers, firsts = (np.array(column) for column in zip(*places))
        keys = np.array([xxhash.xxh64_intdigest(line, SEED) for line in lines], "u8").view("i8")
        hashes, line_of = shingle_hashes(lines)
        whole = np.unique(line_of)
        bands = np.zeros((0, BANDS), "i8")
        if len(whole):
            bands = band_values(bucket_minima(hashes, np.searchsorted(whole, line_of), len(whole), BANDS * ROWS, order))
        # First places come in the order of the lines, so their bands follow one another.
        sizes = np.where(firsts & np.isin(numbers, whole), BANDS, 0)
        offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(line_nos, pa.int32()), pa.array(keys[numbers]),
             pa.ListArray.from_arrays(offsets, bands.ravel())], names=["doc_id", "line_no", "line", "bands"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, seen, waiting = [], {}, 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for line_no, line in enumerate((text.as_py() or b"").split(b"\n")):
                    if line and not line.isspace():
                        first = line not in seen
                        places.append((doc_id, line_no, seen.setdefault(line, len(seen)), first))
                        waiting += first * (len(line) + BANDS * ROWS)
                        if waiting > BATCH_SIZE:
                            yield signed(places, list(seen))
                            places, seen, waiting = [], {}, 0
            if places:
                yield signed(places, list(seen))

    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(compute, "doc_id long, line_no int, line long, bands array<long>"))


def candidate_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` (hash), ``text``, ``size`` (distinct shingles) and ``sketch`` of the wanted lines."""
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = (docs.select(F.explode(F.split("text", "\n")).alias("text")).withColumn("node", F.xxhash64("text"))
             .join(wanted, "node").groupBy("node").agg(F.min("text").alias("text")))

    def sketch(lines: list[tuple]) -> pa.RecordBatch:
        hashes, line_of = shingle_hashes([text.encode("utf-8", "surrogatepass") for _, text in lines])
        order = np.lexsort((hashes, line_of))
        hashes, line_of = hashes[order], line_of[order]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (line_of[1:] != line_of[:-1])]
        hashes, line_of = hashes[new], line_of[new]
        nodes, texts = zip(*lines)
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(texts, pa.string()),
             pa.array(np.bincount(line_of, minlength=len(lines)), pa.int64()),
             list_column(parity_sketches(hashes, line_of, len(lines)))], names=["node", "text", "size", "sketch"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, waiting = [], 0
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines.append((node, text.as_py()))
                waiting += len(lines[-1][1]) + 512
                if waiting > BATCH_SIZE:
                    yield sketch(lines)
                    lines, waiting = [], 0
            if lines:
                yield sketch(lines)

    return cut_lineage(texts.mapInArrow(compute, "node long, text string, size long, sketch array<long>"))


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) of lines whose shingle sets are at least so similar (Jaccard)."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(maxsize=256)  # pairs of the same line follow one another
        def shingles(text: str) -> set[str]:
            return {text[k:k + SHINGLE] for k in range(len(text) - SHINGLE + 1)}

        for frame in frames:
            keep = []
            for left, right in zip(frame["left"], frame["right"]):
                one, two = shingles(left), shingles(right)
                both = len(one & two)
                keep.append(both >= similarity * (len(one) + len(two) - both))
            yield frame.loc[keep, ["a", "b"]]

    sides = texts.select("node", "text")
    return (pairs.join(sides.toDF("a", "left"), "a").join(sides.toDF("b", "right"), "b")
            .mapInPandas(compare, "a long, b long"))


def line_groups(lines: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """``node`` (line hash) and ``component`` of all lines that have near duplicates."""
    shared = shared_bands(lines.select(F.col("line").alias("node"), F.explode("bands").alias("value")), BROADCAST_ROWS)
    texts = candidate_texts(docs, cut_lineage(shared.select("node").distinct()))
    return component_labels(band_links(shared, texts.drop("text"), similarity,
                                       lambda pairs: similar_pairs(pairs, texts, similarity)))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``line_no`` of every line that near-duplicates an earlier one.

    Earlier means in a document of smaller ``doc_id``, or higher up in the same
    one. Lines shorter than a shingle repeat only their exact copies, and blank
    lines repeat nothing.
    """
    lines = cut_lineage(hashed_lines(docs))
    groups = line_groups(lines, docs, similarity)
    placed = (lines.select("doc_id", "line_no", "line").join(groups, F.col("line") == F.col("node"), "left")
              .select("doc_id", "line_no", F.coalesce("component", "line").alias("component")))
    first = (placed.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("first"),
                                             F.count("*").alias("places")).where("places > 1"))
    return (placed.join(first, "component").where(F.struct("doc_id", "line_no") != F.col("first"))
            .select("doc_id", "line_no"))


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one line of each group of near duplicates; adds ``n_lines`` and ``n_dropped``.

    All columns stay; ``text`` loses its repeated lines and is empty if all were.
    Null texts stay null. Rows that share a ``doc_id`` are taken for copies of
    one document, rows without one stay as they are. Columns named ``n_lines``
    or ``n_dropped`` are replaced.
    """
    dropped = (repeated_lines(docs.select("doc_id", "text"), similarity)
               .groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")))
    # The row is kept as one struct, so its columns may have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"))
    rows = (rows.join(dropped, F.col("own.doc_id") == F.col("doc_id"), "left")
            .select("own", "gone", F.split("own.text", "\n").alias("lines")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("own.text")).otherwise(
        F.array_join(F.transform(left, lambda k: F.get("lines", k)), "\n"))
    others = [F.col(f"own.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return rows.select(*others, text.alias("text"),
                       F.greatest(F.coalesce(F.size("lines"), F.lit(0)), F.lit(0)).alias("n_lines"),
                       F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus without the lines that repeat earlier ones."""
    return without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
