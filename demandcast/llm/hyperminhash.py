"""Near-duplicate documents by HyperMinHash: minimum hashes kept in 16 bits each.

A document is the set of its word shingles. Each of its minimum hashes is stored as the number
of its leading zeros and the ten bits that follow, which tells two minima apart almost as well
as all their bits. Documents that agree on a band of these registers are candidates; the share
of equal registers, less what chance makes equal, estimates their similarity; those that may be
similar enough are compared by their full sets. Equal sets count as one, and the members of a
band are first compared with one of them only, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.band_links import band_links, shared_bands
from demandcast.llm.components import component_labels
from demandcast.llm.minhash import bucket_minima, list_column, mixed, parity_sketches, substitutes
from demandcast.llm.simhash import shingle_hashes
from demandcast.session import cut_lineage
from demandcast.sources.tables import read_table

BANDS, ROWS = 32, 6  # of sets 0.85 alike, one pair in four million shares no band
REGISTERS = BANDS * ROWS
MANTISSA = 10
MARGIN = 5.0  # standard deviations by which an estimate may fall short
# Document numbers and shared bands are broadcast up to this many rows (8 bytes each).
BROADCAST_ROWS = 2_000_000
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>, sketch array<long>"


def registers(minima: np.ndarray) -> np.ndarray:
    """Leading zeros (six bits) and the MANTISSA bits behind the first one of each 64-bit minimum."""
    fraction, exponent = np.frexp(minima.astype("f8"))
    zeros = np.minimum(64 - exponent, 63).astype("u2")
    mantissa = np.maximum((2 * fraction - 1) * 2 ** MANTISSA, 0).astype("u2")
    return (zeros << np.uint16(MANTISSA)) | mantissa


def band_values(rows: np.ndarray) -> np.ndarray:
    """One 64-bit number per band of registers; equal numbers mean equal bands."""
    parts = rows.reshape(len(rows), BANDS, ROWS).astype("u8")
    value = np.tile(np.arange(BANDS, dtype="u8"), (len(rows), 1))
    for k in range(ROWS):
        value = mixed((value << np.uint64(16)) ^ (value >> np.uint64(48)) ^ parts[:, :, k])
    return value.view("i8")


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Registers, bands and set key of every document; only ``n_shingles`` (0) where there are no words."""
    order = substitutes(REGISTERS)

    def signed(doc_ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        hashes, set_of = mixed(np.concatenate(sets)), np.repeat(np.arange(len(sets)), sizes)
        rows = registers(bucket_minima(hashes, set_of, len(sets), REGISTERS, order))
        keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array([row.tobytes() for row in rows], pa.binary()), list_column(band_values(rows)),
             list_column(parity_sketches(hashes, set_of, len(sets)))],
            names=["doc_id", "n_shingles", "set_key", "registers", "bands", "sketch"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            doc_ids, sets, waiting, wordless = [], [], 0, []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.unique(np.array(shingle_hashes(text.as_py() or b"", shingle_words), dtype="u8"))
                if not len(own):
                    wordless.append(doc_id)
                    continue
                doc_ids.append(doc_id)
                sets.append(own)
                waiting += len(own) + REGISTERS
                if waiting > 500_000:
                    yield signed(doc_ids, sets)
                    doc_ids, sets, waiting = [], [], 0
            if sets:
                yield signed(doc_ids, sets)
            if wordless:
                schema = schema or signed([0], [np.zeros(1, "u8")]).schema
                yield pa.RecordBatch.from_pylist([{"doc_id": d, "n_shingles": 0} for d in wordless], schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(compute, SIGNATURE_SCHEMA)


def chance_matches(sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Probability that registers of different minima are equal, for sets of these sizes."""
    def octaves(n: np.ndarray) -> np.ndarray:
        beyond = np.exp(-np.outer(n / REGISTERS, 0.5 ** np.arange(42)))
        share = np.diff(beyond, axis=1)
        return share / share.sum(axis=1, keepdims=True)
    return (octaves(sizes) * octaves(others)).sum(axis=1) / 2 ** MANTISSA


def may_be_similar(frame: pd.DataFrame, similarity: float) -> np.ndarray:
    """Whether the estimate from both documents' registers, less chance matches, is near ``similarity``."""
    rows = [np.frombuffer(b"".join(frame[c]), "u2").reshape(-1, REGISTERS) for c in ("registers_a", "registers_b")]
    chance = chance_matches(frame["n_a"].to_numpy("f8"), frame["n_b"].to_numpy("f8"))
    estimate = ((rows[0] == rows[1]).mean(axis=1) - chance) / (1 - chance)
    # Twice the variance: of the minima that the sets have, and of those that fill empty buckets.
    return estimate >= similarity - MARGIN * (2 * similarity * (1 - similarity) / REGISTERS) ** 0.5


def confirmed_links(pairs: DataFrame, prints: DataFrame, docs: DataFrame, similarity: float,
                    shingle_words: int) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose full sets are at least so similar."""
    def estimate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.loc[may_be_similar(frame, similarity) if len(frame) else [], ["a", "b"]]

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [np.unique(np.array(shingle_hashes(text or b"", shingle_words), dtype="u8")).view("i8")
                    for text in frame["text"]]
            yield pd.DataFrame({"node": frame["node"], "shingles": sets})

    sides = prints.select("node", "n_shingles", "registers")
    pairs = cut_lineage(pairs.distinct().join(sides.toDF("a", "n_a", "registers_a"), "a")
                        .join(sides.toDF("b", "n_b", "registers_b"), "b").mapInPandas(estimate, "a long, b long"))
    wanted = cut_lineage(pairs.select("a").union(pairs.select("b")).distinct().toDF("node"))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    # Of rows that share a document number, each may be the one whose set the number stands for.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary")).join(wanted, "node")
    sets = cut_lineage(texts.mapInPandas(hashed, "node long, shingles array<long>").dropDuplicates(["node"]))
    both = F.size(F.array_intersect("one", "two"))
    return (pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
            .select("a", "b", both.alias("both"), (F.size("one") + F.size("two") - both).alias("either"))
            .where(F.col("both") >= F.col("either") * F.lit(similarity) - 1e-6).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.85, shingle_words: int = 5) -> DataFrame:
    """Groups of documents linked by steps of at least ``similarity`` (Jaccard, distinct word shingles).

    Returns per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` of its group) and ``kept`` (whether that is its
    own). A text of fewer words is one shingle; null texts and those without
    words have none and stand alone. Rows without a ``doc_id`` join the group of
    an equal set, or stay without one and are kept. Rows that share a ``doc_id``
    should be copies. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = cut_lineage(signatures(docs, shingle_words))
    prints = cut_lineage(
        signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.any_value(F.struct("n_shingles", "registers", "bands", "sketch")).alias("own"))
        .select("set_key", "node", "own.*"))
    shared = shared_bands(prints.select("node", F.explode("bands").alias("value")), BROADCAST_ROWS)
    sketches = prints.select("node", F.col("n_shingles").alias("size"), "sketch")
    labels = component_labels(band_links(shared, sketches, similarity, lambda pairs: confirmed_links(
        pairs, prints, docs, similarity, shingle_words)))
    groups = prints.select("set_key", "node").join(labels, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus, by five-word shingles and a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), similarity=0.85, shingle_words=5)
