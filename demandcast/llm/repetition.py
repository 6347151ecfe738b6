"""Quality rules on repetition within a text, by suffix arrays over its words.

Sorting all suffixes of a text puts repeated passages next to each other; the
longest common prefix of neighbours is the longest repeat that starts at a
word. The spans of these repeats together are the repeated part of the text.
Many texts share one array operation: suffixes are sorted by text first, so
passages are only compared within their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.tables import read_table

WINDOW_WORDS = 5
# Texts are taken together up to about this many words; a longer text is alone.
BATCH_WORDS = 400_000
SYMBOLS = b"#*$%&|<>"
SPACES = b"\t\n\x0b\x0c\r "
RESULT_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, covered double, longest_repeat long")


def repeat_lengths(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from it that its text has twice or more.

    ``words`` are word numbers, ``text_of`` the ascending number of the text of
    each. Suffixes are ranked by prefixes of doubling length; ranks of every
    length are kept to read off common prefixes afterwards.
    """
    n = len(words)
    ends = np.searchsorted(text_of, text_of, side="right")
    order = np.lexsort((words, text_of))
    new = np.r_[True, (np.diff(words[order]) != 0) | (np.diff(text_of[order]) != 0)]
    ranks = np.empty(n + 1, "i8")
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks[n] = -1
    levels, step = [ranks.copy()], 1
    while True:
        open_ = np.flatnonzero(np.bincount(ranks[:n], minlength=n)[ranks[:n]] > 1)
        if not len(open_):
            break
        beyond = np.where(open_ + step < ends[open_], open_ + step, n)
        own, after = ranks[open_], ranks[beyond]
        order = np.lexsort((after, own))
        own, after, at = own[order], after[order], np.arange(len(order))
        first = np.maximum.accumulate(np.where(np.r_[True, np.diff(own) != 0], at, 0))
        same = np.maximum.accumulate(np.where(np.r_[True, (np.diff(own) != 0) | (np.diff(after) != 0)], at, 0))
        ranks[open_[order]] = own + same - first
        levels.append(ranks.copy())
        step *= 2
    suffixes = np.empty(n, "i8")
    suffixes[ranks[:n]] = np.arange(n)
    left, right, common = suffixes[:-1].copy(), suffixes[1:].copy(), np.zeros(max(n - 1, 0), "i8")
    close = np.flatnonzero(text_of[left] == text_of[right])
    for level in range(len(levels) - 1, -1, -1):
        a, b = left[close], right[close]
        equal = close[(levels[level][a] == levels[level][b]) & (a < n) & (b < n)]
        equal = equal[(left[equal] + (1 << level) <= ends[suffixes[equal]])
                      & (right[equal] + (1 << level) <= ends[suffixes[equal + 1]])]
        common[equal] += 1 << level
        left[equal] += 1 << level
        right[equal] += 1 << level
        left[left >= ends[suffixes[:-1]]] = n
        right[right >= ends[suffixes[1:]]] = n
    longest = np.zeros(n, "i8")
    longest[suffixes] = np.maximum(np.r_[0, common], np.r_[common, 0])[:n]
    return longest


def covered_words(lengths: np.ndarray) -> np.ndarray:
    """Whether each word lies within a passage of the given length from its start."""
    steps = np.zeros(len(lengths) + 1, "i8")
    starts = np.flatnonzero(lengths)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths[starts], -1)
    return np.cumsum(steps[:-1]) > 0


def measure_texts(texts: list[bytes], words: list[list[bytes]], min_repeat: int) -> pd.DataFrame:
    """The columns of RESULT_SCHEMA but ``doc_id``, one row per text."""
    sizes = np.array([len(own) for own in words], "i8")
    text_of = np.repeat(np.arange(len(texts)), sizes)
    flat = [word for own in words for word in own]
    word_bytes = np.fromiter(map(len, flat), "i8", len(flat))
    numbers = pd.factorize(np.array(flat, object))[0]
    longest = repeat_lengths(numbers, text_of) if len(numbers) else np.zeros(0, "i8")
    windows = covered_words(np.where(longest >= WINDOW_WORDS, WINDOW_WORDS, 0))
    passages = covered_words(np.where(longest >= min_repeat, longest, 0))
    per_text = lambda marks: np.bincount(text_of, weights=marks, minlength=len(texts)).astype("i8")
    top = np.zeros(len(texts), "i8")
    np.maximum.at(top, text_of, longest)
    chars, symbols, copies = [], [], []
    for text in texts:
        counts = np.bincount(np.frombuffer(text, "u1"), minlength=256)
        # Characters are bytes other than the second and later ones of a character.
        chars.append(counts[:128].sum() + counts[192:].sum() - counts[list(SPACES)].sum())
        symbols.append(counts[list(SYMBOLS)].sum())
        lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
        copies.append(len(lines) - len(set(lines)))
    return pd.DataFrame({"n_words": sizes, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": copies,
                         "n_repeat_words": per_text(windows),
                         "covered": per_text(passages * word_bytes) / np.maximum(per_text(word_bytes), 1), "longest_repeat": top})


def measure_repetition(docs: DataFrame, min_repeat: int = 8) -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    ``covered`` is the share of the text, by bytes of its words, within repeated
    passages of at least ``min_repeat`` words. So a few long words weigh as much as
    they fill. Null and empty texts count zero throughout.
    """
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held: tuple[list, list, list] = ([], [], [])
            waiting = 0
            for k, (doc_id, text) in enumerate(zip(frame["doc_id"].astype("Int64"), frame["text"]), start=1):
                text = text or b""
                for column, value in zip(held, (doc_id, text, text.split())):
                    column.append(value)
                waiting += len(held[2][-1])
                if waiting >= BATCH_WORDS or k == len(frame):
                    out = measure_texts(held[1], held[2], min_repeat)
                    out.insert(0, "doc_id", pd.array(held[0], "Int64"))
                    yield out
                    held, waiting = ([], [], []), 0

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInPandas(measure, RESULT_SCHEMA))


def repetition_rules(docs: DataFrame, min_words: int = 10, max_window_percent: int = 20,
                     min_repeat: int = 8, max_covered: float = 0.2, max_repeat: int = 50) -> DataFrame:
    """Judge every document by length and repetition.

    ``base_failed``: fewer than ``min_words`` words, or over
    ``max_window_percent`` percent of words in repeated five-word windows.
    ``kept`` also needs at most ``max_covered`` of the text, by size, in repeated
    passages of ``min_repeat`` words or more, none longer than ``max_repeat`` words.
    One result row per row of ``docs``; null texts have no words and fail.
    """
    measured = measure_repetition(docs, min_repeat)
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_window_percent * F.col("n_words")))
    return (measured.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("covered") <= max_covered)
                        & (F.col("longest_repeat") <= max_repeat)))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdict for every document of the corpus."""
    judged = repetition_rules(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "covered", "longest_repeat")
