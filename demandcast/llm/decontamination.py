"""Benchmark passages in training documents, found by winnowed fingerprints.

Every run of ``gram_words`` words has a hash; of each ``window_words`` words
only the smallest hash is kept. Two texts that share a whole window keep the
same hash for it, so a join of the kept hashes misses no shared window. Around
each hit the words themselves are compared, which settles how far the shared
passage reaches. All of it is built-in column expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.naming import unused_name
from demandcast.sources.tables import read_table

# Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Benchmark fingerprints are broadcast up to this many rows (about 150 bytes each).
BROADCAST_ROWS = 200_000


def word_list(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def kept_hashes(texts: DataFrame, gram_words: int, window_words: int) -> DataFrame:
    """Winnow ``words`` and return the other columns with ``hash`` and ``place`` of each kept gram."""
    grams = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - gram_words + 1, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, *[F.get("words", i + k) for k in range(1, gram_words)]).alias("hash"),
                                 i.alias("place")))
    others = [c for c in texts.columns if c != "words"]
    per_window = window_words - gram_words + 1
    # Distinct places, as these are numbers and structs would be compared pair by pair.
    places = F.array_distinct(F.transform(
        "grams", lambda _, i: F.array_min(F.slice("grams", i + 1, per_window))["place"]))
    return (texts.select(*others, grams.alias("grams"))
            .select(*others, F.explode(F.transform(places, lambda place: F.get("grams", place))).alias("kept"))
            .select(*others, "kept.hash", "kept.place"))


def words_around(gram_words: int, window_words: int) -> Column:
    """The words of every window that contains the gram at ``place``; null beyond the text."""
    reach = window_words - gram_words
    return F.array(*[F.get("words", F.col("place") + k) for k in range(-reach, window_words)])


def shared_windows(docs: DataFrame, items: DataFrame, gram_words: int, window_words: int) -> DataFrame:
    """Windows of ``items`` within ``docs``: ``doc_id``, ``item_id`` and the ``places`` of their words.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``words``.
    """
    reach = window_words - gram_words
    around = words_around(gram_words, window_words)
    known = (kept_hashes(items.withColumn("whole", F.col("words")), gram_words, window_words)
             .withColumnRenamed("whole", "words").select("item_id", "hash", around.alias("expected")))
    known = known.distinct()
    if known.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    listed = docs.select("doc_id", word_list(F.col("text")).alias("words"))
    hits = (kept_hashes(listed, gram_words, window_words).join(known, "hash")
            .groupBy("doc_id").agg(F.collect_set(F.struct("place", "item_id", "expected")).alias("hits"))
            .withColumnRenamed("doc_id", "hit_doc"))
    found = (docs.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc")))
             .select("doc_id", word_list(F.col("text")).alias("words"), "hits")
             .select("doc_id", "words", F.explode("hits").alias("hit"))
             .select("doc_id", "words", "hit.*")
             .select("doc_id", "item_id", "place", F.zip_with(
                 around, "expected", lambda own, other: F.coalesce(own == other, F.lit(False))).alias("equal")))
    starts = F.filter(F.lit(list(range(reach + 1))),
                      lambda k: F.forall(F.slice("equal", k + 1, window_words), lambda same: same))
    places = F.flatten(F.transform(starts, lambda k: F.sequence(
        F.col("place") - reach + k, F.col("place") - reach + k + window_words - 1)))
    return (found.select("doc_id", "item_id", F.array_distinct(places).alias("places"))
            .where(F.size("places") > 0))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                  gram_words: int = 5) -> DataFrame:
    """Count the words of each document that lie within a window of benchmark words.

    A window is ``window_words`` consecutive words of an item, or all words of
    a shorter item. Returns per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit``, ``n_items`` (items with a window in the document),
    ``item_ids`` (their ids as text, sorted) and ``contaminated``. Null and
    empty texts have no words and no hits; items without words match nothing;
    other columns are ignored. Rows that share a ``doc_id`` are taken for
    copies of one document.
    """
    docs = docs.select("doc_id", "text")
    items = (benchmark.select("item_id", word_list(F.col("text")).alias("words"))
             .withColumn("n", F.size("words")).where("n > 0"))
    short = [r["n"] for r in items.where(F.col("n") < window_words).select("n").distinct().collect()]
    windows = shared_windows(docs, items.where(F.col("n") >= window_words).drop("n"), gram_words, window_words)
    for n in sorted(short):  # lengths below one window
        windows = windows.union(shared_windows(docs, items.where(F.col("n") == n).drop("n"), n, n))
    hits = windows.groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    hits = hits.withColumnRenamed("doc_id", "hit_doc")
    n_words = F.size(F.array_remove(F.split("text", SEPARATORS), ""))
    return (docs.select("doc_id", F.coalesce(F.greatest(n_words, F.lit(0)), F.lit(0)).cast("long").alias("n_words"))
            .join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
                    (F.col("n_hit") > 0).alias("contaminated")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                         gram_words: int = 5) -> DataFrame:
    """Drop the documents that hold a benchmark window; all columns stay."""
    # Texts are told apart by a digest, as ids may be missing or repeated.
    key, name = F.sha2(F.col("text").cast("binary"), 256), unused_name("hit_text", docs)
    hit = (contamination(docs.select(key.alias("doc_id"), "text"), benchmark, window_words, gram_words)
           .where("contaminated").select(F.col("doc_id").alias(name)).distinct())
    return docs.join(hit, key.eqNullSafe(F.col(name)), "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every document of the corpus that repeats passages of the benchmark.

    ``items_sha256`` digests the comma-joined ids of the items found.
    """
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
