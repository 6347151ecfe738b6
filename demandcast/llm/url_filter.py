"""Page filter on addresses: fixed rules, then words found in host names.

Host names run words together. The most likely split of each name is found
with word frequencies from the pages' own text; a multinomial naive Bayes
classifier over the words of host and path, trained on the pages that the rules
decide, then judges the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import cut_lineage
from demandcast.sources.tables import read_table

# Verdict, host and path; a rule also holds for subdomains and longer paths.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
MAX_WORD = 20


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null address or one without ://."""
    part = lambda k: F.coalesce(F.regexp_extract("url", ADDRESS, k), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumn("host", F.translate(part(1), upper, upper.lower())).withColumn("path", part(2))


def longest_rule(rules: list[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``, else null."""
    ordered = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    return F.coalesce(*[
        F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
               F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, host, path in ordered])


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` of the lower-case words of at most MAX_WORD letters in marked-up ``text``."""
    words = F.split(F.regexp_replace(F.lower("text"), "<[^>]*>", " "), r"[^\p{L}]+")
    return (texts.select(F.explode(words).alias("word"))
            .where(F.length("word").between(1, MAX_WORD)).groupBy("word").count())


def best_split(name: str, costs: dict[tuple[int, int], float], unknown: float) -> list[str]:
    """The cheapest split of ``name``; ``costs`` has known words by place, others cost more by length."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + costs.get((start, end), unknown + 2.3 * (end - start)), start)
                        for start in range(max(0, end - MAX_WORD), end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name`` and its ``words`` by the most likely split under word frequencies (Viterbi).

    ``names`` are distinct; each is joined with the counts of the words it can
    hold, so the vocabulary is never gathered anywhere.
    """
    total = counts.agg(F.sum("count")).first()[0] or 1
    starts = F.explode(F.sequence(F.lit(0), F.length("name") - 1))
    lengths = F.explode(F.sequence(F.lit(1), F.least(F.lit(MAX_WORD), F.length("name") - F.col("start"))))
    parts = (names.where(F.length("name") > 0).select("name", starts.alias("start"))
             .select("name", "start", lengths.alias("length"))
             .withColumn("word", F.expr("substring(name, start + 1, length)")))
    known = (parts.join(counts, "word").groupBy("name")
             .agg(F.collect_list(F.struct("start", "length", "count")).alias("known")))

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = []
            for name, found in zip(frame["name"], frame["known"]):
                costs = {(w["start"], w["start"] + w["length"]): math.log(total / w["count"])
                         for w in (found if found is not None else ())}
                words.append(best_split(name, costs, math.log(total) + 1))
            yield pd.DataFrame({"name": frame["name"], "words": words})

    return names.join(known, "name", "left").mapInPandas(split, "name string, words array<string>")


def token_weights(tokens: DataFrame) -> tuple[DataFrame, float]:
    """Naive Bayes weight of each ``token`` (log odds of block, smoothed) and of the classes."""
    blocked = F.count_if(F.col("verdict") == "block")
    counts = cut_lineage(tokens.where("verdict IS NOT NULL").groupBy("token")
                         .agg(blocked.alias("block"), (F.count("*") - blocked).alias("allow")))
    size, block, allow = counts.agg(F.count("*"), F.sum("block"), F.sum("allow")).first()
    odds = (F.log((F.col("block") + 1) / F.lit((block or 0) + size + 1.0))
            - F.log((F.col("allow") + 1) / F.lit((allow or 0) + size + 1.0)))
    pages = tokens.where("verdict IS NOT NULL").select("page_row", "verdict").distinct()
    blocks, others = pages.agg(blocked, F.count("*") - blocked).first()
    return counts.select("token", odds.alias("weight")), math.log((blocks + 1) / (others + 1))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on every page address: that of the longest fitting rule, else the classifier's.

    ``pages`` has ``page_id``, ``url`` and ``html`` (the text that word
    frequencies come from; null adds nothing). Returns per row ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict`` and ``odds`` (log odds of block,
    null where a rule decides). Addresses without any known word get the
    verdict of the more frequent class, ties are allowed.
    """
    addressed = cut_lineage(
        with_host_and_path(pages.select("page_id", "url")).withColumn("fit", longest_rule(rules))
        .select(F.monotonically_increasing_id().alias("page_row"), "page_id", "host", "path", "fit.rule", "fit.verdict"))
    names = F.split("host", r"[^\p{L}]+")
    listed = addressed.select("page_row", "verdict", F.explode(names).alias("name")).where("name <> ''")
    split = split_names(listed.select("name").distinct(), cut_lineage(word_counts(pages.select(F.col("html").alias("text")))))
    in_host = listed.join(split, "name").select("page_row", "verdict", F.explode("words").alias("token"))
    in_path = addressed.select("page_row", "verdict", F.explode(F.split(F.lower("path"), r"[^\p{L}\p{N}]+")).alias("token"))
    tokens = cut_lineage(in_host.union(in_path.where("token <> ''")))
    weights, prior = token_weights(tokens)
    odds = (tokens.where("verdict IS NULL").join(weights, "token").groupBy("page_row")
            .agg(F.sum("weight").alias("odds")))
    odds_or_prior = F.when(F.col("verdict").isNull(), F.coalesce("odds", F.lit(0.0)) + prior)
    return (addressed.join(odds, "page_row", "left").withColumn("odds", odds_or_prior)
            .select("page_id", "host", "path", "rule", F.coalesce(
                "verdict", F.when(F.col("odds") > 0, "block").otherwise("allow")).alias("verdict"), "odds"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every crawled page."""
    return judge_pages(read_table(spark, data_dir, "pages"))
