"""Leaked credentials in texts: fixed patterns and randomness tests.

Keys and tokens are random strings, words are not. Every long run of key
characters has its encoding inferred and goes through three tests of
randomness: are all characters of the alphabet equally frequent, do high and
low characters alternate as often as they should, and is a character unrelated
to the one before. Runs for which randomness is rejected are dismissed; the
others are reported. Short runs are easily taken for random by chance, so
rejections are controlled per class of length. All of it is built-in column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.session import cut_lineage
from demandcast.sources.tables import read_table

ASSIGNED = (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
            r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kind, pattern and fewest characters (of the value for assignments).
PATTERNS = [
    ("assign", ASSIGNED, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 16),
    ("hex", r"[0-9a-f]{32,}", 32),
]
CANDIDATE = ("random", r"[A-Za-z0-9+/_-]{20,}={0,2}", 20)
# A key may be joined to words, as in a path, so long parts of a run are judged by themselves too.
PART = ("random", r"[A-Za-z0-9+]{20,}={0,2}", 20)
PART_RANK = len(PATTERNS) + 1
# Encodings from the narrowest on, with their characters in order.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = [
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[a-z]+$", LOWER),
    (r"^[A-Z]+$", UPPER),
    (r"^[a-z2-7]+$", LOWER + "234567"),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[a-z0-9]+$", LOWER + DIGITS),
    (r"^[A-Z0-9]+$", UPPER + DIGITS),
    (r"^[A-Za-z]+$", UPPER + LOWER),
    (r"^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    (r"^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"),
    (r"^[A-Za-z0-9_-]+$", UPPER + LOWER + DIGITS + "-_"),
    (r"", UPPER + LOWER + DIGITS + "-_+/"),
]
# Evidence against randomness is counted in steps of a twentieth of a decade.
EVIDENCE_STEPS, MOST_EVIDENCE = 20, 400


def pattern_matches(docs: DataFrame, patterns: list[tuple[str, str, int]]) -> DataFrame:
    """All leftmost matches: ``doc_id``, ``kind``, ``rank`` (of the kind), ``start``, ``end``, ``match``.

    Places are in characters, the end exclusive. A text is cut at the matches;
    the lengths of the cuts and matches before one add up to its place.
    """
    found = F.array(*[
        F.when(F.col("text").rlike(pattern), F.struct(
            F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.split("text", pattern, -1).alias("gaps"),
            F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("matches")))
        for rank, (kind, pattern, _) in enumerate(patterns)])
    per_kind = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
                .select("doc_id", "row", F.explode(found).alias("found")).where("found IS NOT NULL")
                .select("doc_id", "row", "found.rank", "found.kind", F.posexplode(F.arrays_zip(
                    F.slice("found.gaps", F.lit(1), F.size("found.matches")).alias("gap"),
                    F.col("found.matches").alias("match"))).alias("at", "cut"))
                .select("doc_id", "row", "rank", "kind", "at", F.col("cut.match").alias("match"),
                        F.length("cut.gap").alias("gap"), F.length("cut.match").alias("length")))
    so_far = Window.partitionBy("row", "rank").orderBy("at")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return (per_kind.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
            .select("doc_id", "kind", "rank", "start", "end", "match"))


def key_parts(runs: DataFrame) -> DataFrame:
    """Long parts between the signs / _ and - of the given matches, with their places in the text."""
    joined = runs.where(F.col("match").rlike("[/_-]"))
    parts = pattern_matches(joined.select(F.struct("doc_id", "start").alias("doc_id"), F.col("match").alias("text")), [PART])
    return parts.select("doc_id.doc_id", "kind", F.lit(PART_RANK).alias("rank"),
                        *[(F.col("doc_id.start") + F.col(c)).alias(c) for c in ("start", "end")], "match")


def upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above z (logistic approximation, good to 0.0002)."""
    return 1 / (1 + F.exp(F.least(z * 1.5976 + 0.070565992 * z * z * z, F.lit(700.0))))


def randomness(match: Column) -> Column:
    """Combined p-value of the three tests for the hypothesis that a string is random."""
    body = F.rtrim(F.translate(match, "=", " "))
    letters = F.coalesce(*[F.when(body.rlike(pattern), F.lit(letters)) for pattern, letters in ALPHABETS])

    def tests(given: Column) -> Column:
        codes, size, n = given["codes"], given["size"], F.size(given["codes"]).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda held, x: held + x)
        squares = total(F.transform(F.array_distinct(codes), lambda c: F.pow(
            F.size(F.filter(codes, lambda other: other == c)).cast("double"), F.lit(2.0))))
        # Wilson-Hilferty: the cube root of chi-squared is about normal.
        free = size - 1
        spread = 2 / (9 * free)
        uniform = (F.pow((squares * size / n - n) / free, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)
        steps = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        middle = (size - 1) / 2
        changes = F.size(F.filter(steps, lambda s: (s["a"] > middle) != (s["b"] > middle))).cast("double")
        runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial = total(F.transform(steps, lambda s: (s["a"] - middle) * (s["b"] - middle)))
        serial = serial / (F.sqrt(n - 1) * (size * size - 1) / 12)
        floor = lambda p: F.greatest(p, F.lit(1e-30))
        half = -(F.log(floor(upper_tail(uniform))) + F.log(floor(2 * upper_tail(F.abs(runs))))
                 + F.log(floor(2 * upper_tail(F.abs(serial)))))
        half = F.greatest(half, F.lit(0.0))
        return F.exp(-half) * (1 + half + half * half / 2)  # Fisher: chi-squared with six degrees of freedom

    given = F.struct(F.transform(F.split(body, ""), lambda c: F.instr(letters, c) - 1).alias("codes"),
                     F.length(letters).cast("double").alias("size"))
    return F.element_at(F.transform(F.array(given), tests), 1)


def random_strings(matches: DataFrame, false_rate: float) -> DataFrame:
    """Matches for which randomness is not rejected.

    In each class of length (doubling from one to the next) the rejections are
    those of the Benjamini-Hochberg procedure at ``false_rate``: at most that
    share of the dismissed strings is random. It runs on counts per step of
    evidence, so no class is ever sorted as a whole.
    """
    evidence = F.least(F.floor(-F.log10(F.greatest("p", F.lit(1e-30))) * EVIDENCE_STEPS), F.lit(MOST_EVIDENCE))
    scored = cut_lineage(matches.withColumn("p", randomness(F.col("match")))
                         .withColumn("evidence", evidence)
                         .withColumn("size_class", F.floor(F.log2(F.length("match")))))
    counts = scored.groupBy("size_class", "evidence").count()
    strongest_first = Window.partitionBy("size_class").orderBy(F.desc("evidence"))
    rejected = F.sum("count").over(strongest_first)
    tested = F.sum("count").over(Window.partitionBy("size_class"))
    limits = (counts.withColumn("rejected", rejected).withColumn("tested", tested)
              .where(F.pow(F.lit(10.0), -F.col("evidence") / EVIDENCE_STEPS)
                     <= false_rate * F.col("rejected") / F.col("tested"))
              .groupBy("size_class").agg(F.min("evidence").alias("least")))
    return (scored.join(limits, "size_class", "left")
            .where(F.col("least").isNull() | (F.col("evidence") < F.col("least"))).select(*matches.columns))


def find_secrets(docs: DataFrame, false_rate: float = 0.01) -> DataFrame:
    """Spans of likely secrets in every text.

    Returns per row of ``docs``: ``doc_id``, ``base`` (pattern matches) and
    ``spans`` (also random strings that touch no pattern match), arrays of
    (``start``, ``rank``, ``kind``, ``end``) in this order. A random part of a
    run of key characters counts where the whole run does not. Null and empty
    texts have none. Purely decimal strings are numbers, not secrets. Rows that
    share a ``doc_id`` are taken for copies of one document.
    """
    docs = docs.select("doc_id", "text")
    matches = cut_lineage(pattern_matches(docs, [*PATTERNS, CANDIDATE]))
    value = F.when(F.col("kind") == "assign", F.regexp_extract("match", ASSIGNED, 1)).otherwise(F.col("match"))
    fewest = F.create_map(*[F.lit(x) for kind, _, least in PATTERNS for x in (kind, least)])
    base = matches.where("kind <> 'random'").where(F.length(value) >= fewest[F.col("kind")])
    runs = matches.where("kind = 'random'")
    random = random_strings(runs.union(key_parts(runs)).where(~F.col("match").rlike("^[0-9]+$")), false_rate)
    span = F.struct("start", "rank", "kind", "end")
    is_base = lambda s: s["kind"] != "random"
    found = (base.union(random).groupBy("doc_id").agg(F.array_sort(F.collect_set(span)).alias("all"))
             .withColumn("base", F.filter("all", is_base))
             .withColumn("apart", F.filter("all", lambda s: is_base(s) | ~F.exists(
                 "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
             .withColumn("whole", F.filter("apart", lambda s: s["rank"] < PART_RANK))
             .select(F.col("doc_id").alias("hit_doc"), "base", F.filter("apart", lambda s: (s["rank"] < PART_RANK) | ~F.exists(
                 "whole", lambda w: (w["start"] <= s["start"]) & (s["end"] <= w["end"]))).alias("spans")))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return (docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("hit_doc")), "left")
            .select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans")))


def span_text(spans: str) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document of the corpus, with counts per pattern and a digest."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind, _, _ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(span_text("base"), 256).alias("base_sha256"),
                        span_text("spans").alias("spans"))
