"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class of labelled documents is a normal distribution over a dozen
transformed text statistics. Class covariances are shrunk towards the common
one and towards its diagonal, so that rare classes and constant statistics stay
usable. The sums that means and covariances need are added up where the rows
are; only a few hundred numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.naming import unused_name
from demandcast.session import cut_lineage
from demandcast.sources.tables import read_table

STATISTICS = ["log_words", "word_length", "short_words", "word_variety", "repeated_lines", "line_length",
              "upper", "digits", "symbols", "exclamations", "stops", "non_ascii"]
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]\\^~_=+/@", b"!?", b".,;:",
                bytes(range(128, 256))]


def text_statistics(text: bytes) -> list[float]:
    """Statistics of one text in the order of STATISTICS; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    lengths = np.fromiter(map(len, words), "i8", n)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = sum(map(len, lines)) - sum(map(len, set(lines)))
    counts = np.bincount(np.frombuffer(text, "u1"), minlength=256)
    shares = [np.sqrt(counts[list(members)].sum() / size) for members in BYTE_CLASSES]
    return [np.log1p(n), np.log(lengths.mean()), (lengths <= 3).mean(), np.log(len(set(words))) / np.log(n + 1),
            repeated / size, np.log(size / len(lines)), *shares]


def text_key() -> Column:
    """Digest of the text; rows with equal texts are judged alike, whatever their ids."""
    return F.sha2(F.col("text").cast("binary"), 256)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (digest) and ``statistics`` (an array of numbers) of every whole text."""
    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "text_key": frame["text_key"],
                                "statistics": [text_statistics(text or b"") for text in frame["text"]]})

    return (docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("binary"))
            .mapInPandas(compute, "doc_id long, text_key string, statistics array<double>"))


class Discriminant(NamedTuple):
    """Per class (0, 1): log prior, mean and inverse Cholesky factor of the covariance."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors):
            scaled = (rows - mean) @ factor.T
            density.append(prior + np.log(factor.diagonal()).sum() - 0.5 * (scaled ** 2).sum(1))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(labelled: DataFrame, shrink_to_common: float = 0.1,
                     shrink_to_diagonal: float = 0.05) -> Discriminant:
    """Fit on rows of ``statistics`` and ``label`` (0 or 1); other labels are ignored.

    A class without rows gets the common distribution, so scores fall back to
    the share of labels; without any label they are 0.5.
    """
    size = len(STATISTICS) + 1

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, size, size))
        for frame in frames:
            rows = np.column_stack([np.ones(len(frame)), np.stack(frame["statistics"])]) if len(frame) else None
            for label in (0, 1) if rows is not None else ():
                own = rows[frame["label"].to_numpy() == label]
                sums[label] += own.T @ own
        label, i, j = (index.ravel() for index in np.indices(sums.shape))
        yield pd.DataFrame({"label": label, "i": i, "j": j, "total": sums.ravel()})

    sums = np.zeros((2, size, size))
    parts = labelled.where("label IN (0, 1)").select("statistics", F.col("label").cast("int"))
    totals = parts.mapInPandas(add_up, "label int, i int, j int, total double").groupBy("label", "i", "j")
    for row in totals.agg(F.sum("total").alias("total")).collect():  # two small matrices
        sums[row["label"], row["i"], row["j"]] = row["total"]

    def moments(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = total[0, 1:] / max(total[0, 0], 1)
        return mean, total[1:, 1:] / max(total[0, 0], 1) - np.outer(mean, mean)

    common_mean, common = moments(sums.sum(0))
    means, factors = [], []
    for total in sums:
        mean, own = moments(total) if total[0, 0] else (common_mean, common)
        mixed = (1 - shrink_to_common) * own + shrink_to_common * common
        mixed = (1 - shrink_to_diagonal) * mixed + np.diag(shrink_to_diagonal * mixed.diagonal() + 1e-6)
        means.append(mean)
        factors.append(np.linalg.inv(np.linalg.cholesky(mixed)))
    counts = sums[:, 0, 0]
    return Discriminant(np.log((counts + 0.5) / (counts.sum() + 1)), np.array(means), np.array(factors))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def scored_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``score`` of every row of ``docs``."""
    statistics = cut_lineage(document_statistics(docs))
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    model = fit_discriminant(statistics.join(known, "doc_id"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = np.stack(frame["statistics"]) if len(frame) else np.zeros((0, len(STATISTICS)))
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "text_key": frame["text_key"],
                                "score": model.scores(rows)})

    return statistics.mapInPandas(score, "doc_id long, text_key string, score double")


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document by a classifier trained on the labelled ones that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor, anything else
    ignored). Returns per row of ``docs``: ``doc_id``, ``held_out``, ``score``
    (likelihood of label 1, from 0 to 1) and ``predicted`` (1 from
    ``threshold`` up). Null and empty texts are scored like texts without
    words; only texts enter the statistics, never other columns.
    """
    return (scored_texts(docs, labels)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Drop the documents that the classifier rejects; all columns stay."""
    name = unused_name("poor_text", docs)
    poor = scored_texts(docs, labels).where(F.col("score") < threshold).select(F.col("text_key").alias(name)).distinct()
    return docs.join(poor, text_key().eqNullSafe(F.col(name)), "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document of the corpus, trained on the labels table."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
