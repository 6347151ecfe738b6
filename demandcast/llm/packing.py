"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Token lengths are small integers, so a packing is decided on the histogram of
lengths alone: its size depends on the sequence capacity and not on the number
of documents. The histogram goes to the driver, a plan of at most a few
thousand segments comes back, and every piece finds its sequence and offset by
its length and its rank among the pieces of that length.

The plan follows the linear grouping scheme for bin packing. Large lengths are
put into groups of equal cardinality and rounded up to the longest of their
group; a linear programme over the few rounded sizes finds the combinations of
sizes that fill sequences best; actual lengths take the places of the rounded
ones; what is left, with the small lengths, goes where it fits most tightly.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.session import cut_lineage
from demandcast.sources.tables import read_table

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN_SCHEMA = ("length long, from_rank long, to_rank long, per_sequence long, "
               "first_sequence long, first_offset long")
# Pieces of one length are ranked in slices of about this many rows.
RANK_SLICE_ROWS = 10_000
# A space between two characters that are none.
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
WORD_AND_END = re.compile(r"([^\W\d_]++)([\x00-\x7F].*)", re.S)


def load_encoder(name: str, folder: str | None = None):
    """Function from text to token ids for a tokenizer file (``.json``).

    ``folder`` defaults to the environment variable TOKENIZER_DIR of the
    process that encodes. Special tokens written out in a text get their own ids.
    """
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    # The fast call gives the same ids and skips the places of the tokens in the text.
    return lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def splits_at_spaces(tokenizer) -> bool:
    """Whether a tokenizer always starts a token at a single space between two other characters.

    That is so for the usual byte-level splitting, if nothing changes the text before it.
    """
    rules = json.loads(tokenizer.to_str())
    splitter = rules["pre_tokenizer"] or {}
    plain = all(not (token["lstrip"] or token["rstrip"] or " " in token["content"]) for token in rules["added_tokens"])
    return (plain and rules["normalizer"] is None and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True) and not splitter["add_prefix_space"])


class RecentValues:
    """Values by key; of those not asked for again, at most ``limit`` to twice as many are kept."""

    def __init__(self, limit: int):
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.limit = limit

    def unknown(self, keys: set[str]) -> list[str]:
        """The keys that have no value yet; ``new`` then has all the others."""
        if len(self.new) > self.limit:
            self.old, self.new = self.new, {}
        missing = keys.difference(self.new)
        self.new.update((key, self.old[key]) for key in missing if key in self.old)
        return [key for key in missing if key not in self.new]


class RememberingEncoder:
    """Token ids of texts, as little-endian 32-bit numbers, that seldom encodes a word twice.

    Texts are cut where the tokenizer starts a token anyway, before single spaces and behind
    words, so the ids are those of the whole text. A text in which a special token is written out
    is encoded whole. ``keep`` bounds the number of pieces whose ids are remembered.
    """

    def __init__(self, name: str, folder: str | None = None, keep: int = 600_000):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
        self.tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = not splits_at_spaces(self.tokenizer)
        self.pieces = RecentValues(keep)  # with the space before them
        self.words = RecentValues(keep)
        self.ends = RecentValues(keep)  # what follows a word up to the next space

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces; words and what follows them are looked up on their own."""
        found = [WORD_AND_END.fullmatch(piece) for piece in pieces]
        parts = [match.groups() if match and match[1].isalpha() else (piece, "") for piece, match in zip(pieces, found)]
        for known, space, wanted in ((self.words, " ", {word for word, _ in parts}), (self.ends, "", {end for _, end in parts})):
            new = known.unknown(wanted)
            known.new.update(zip(new, self.encode([space + part for part in new])))
        words, ends = self.words.new, self.ends.new
        self.pieces.new.update((piece, words[word] + ends[end]) for piece, (word, end) in zip(pieces, parts))

    def __call__(self, text: str) -> bytes:
        if self.whole or any(token in text for token in self.special):
            return self.encode([text])[0]
        first, *pieces = BETWEEN_WORDS.split(text)
        new = self.pieces.unknown(set(pieces))
        if new:
            self.learn(new)
        return self.encode([first])[0] + b"".join(map(self.pieces.new.__getitem__, pieces))


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str, tokenizer_dir: str | None = None,
                 end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` ids.

    A document is its text's ids followed by ``end_id``; a null text counts as
    empty. Only longer documents are cut, into full pieces after a first piece
    that takes the remainder. ``with_ids`` adds the ids themselves.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = RememberingEncoder(tokenizer, tokenizer_dir), array("I", [end_id]).tobytes()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encode(text or "") + end
                size = len(ids) // 4
                first = (size - 1) % capacity + 1
                for piece, start in enumerate([0, *range(first, size, capacity)]):
                    part = ids[4 * start:4 * (start + capacity if piece else first)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part),
                                 np.frombuffer(part, "<i4") if with_ids else None))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out if with_ids else out.drop(columns="ids")

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def group_sizes(counts: dict[int, int], groups: int) -> list[tuple[int, list[int]]]:
    """Split lengths, longest first, into at most ``groups`` groups of about equal cardinality.

    Returns (rounded size, lengths) per group; a length stays whole, so a very
    common length is a group of its own.
    """
    share, out, held = sum(counts.values()) / groups, [], 0
    for length in sorted(counts, reverse=True):
        if not out or held >= share:
            out.append((length, []))
            held = 0
        out[-1][1].append(length)
        held += counts[length]
    return out


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes within ``capacity`` that is worth most (bounded-depth knapsack)."""
    depth = capacity // int(sizes.min())
    rest = np.arange(capacity + 1)[None, :] - sizes[:, None]
    fits, rest = rest >= 0, np.maximum(rest, 0)
    value, picks = np.zeros(capacity + 1), []
    for _ in range(depth):
        options = np.where(fits, value[rest] + values[:, None], -1.0)
        pick = options.argmax(0)
        top = options[pick, np.arange(capacity + 1)]
        picks.append(np.where(top > value, pick, -1))
        value = np.maximum(top, value)
    pattern, room = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            pattern[pick[room]] += 1
            room -= sizes[pick[room]]
    return float(value[capacity]), pattern


def size_patterns(sizes: list[int], demand: list[int], capacity: int,
                  gap: float = 1e-4) -> list[tuple[np.ndarray, int]]:
    """Patterns of sizes with how often to use each, by column generation.

    Solves the linear programme of the cutting-stock problem until its value is
    within ``gap`` of the lower bound and rounds down, so a few pieces per size
    stay over.
    """
    sizes, demand = np.array(sizes), np.array(demand, dtype=float)
    basis = np.diag((capacity // sizes).astype(float))
    uses = demand / basis.diagonal()
    for _ in range(60 * len(sizes)):
        inverse = np.linalg.inv(basis)
        uses = np.maximum(inverse @ demand, 0.0)
        prices = np.ones(len(sizes)) @ inverse
        worth, pattern = best_pattern(sizes, np.maximum(prices, 0.0), capacity)
        if worth <= 1 + gap:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1.0), np.inf)
        basis[:, int(ratio.argmin())] = pattern
    return [(basis[:, k], int(uses[k] + 1e-6)) for k in range(len(sizes)) if uses[k] >= 1]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 96,
                   small: int | None = None) -> list[tuple[int, int, int, int, int, int]]:
    """Plan of a packing: which ranks of each length go to which sequences, and where.

    ``counts`` has the number of pieces per length. A row (length, from_rank,
    to_rank, per_sequence, first_sequence, first_offset) puts the pieces of
    those ranks, ``per_sequence`` of them to a sequence, behind one another from
    ``first_offset``. ``groups`` is the number of rounded sizes, ``small`` the
    length up to which pieces are only used to fill gaps (an eighth of the
    capacity by default).
    """
    small = capacity // 8 if small is None else small
    left, ranks, plan = dict(counts), dict.fromkeys(counts, 0), []
    open_runs: list[tuple[int, int, int]] = []  # (room, first sequence, sequences)
    n_sequences = 0

    def place(length: int, sequences: int, each: int, first: int, offset: int) -> None:
        rank = ranks[length]
        plan.append((length, rank, rank + sequences * each, each, first, offset))
        ranks[length] += sequences * each
        left[length] -= sequences * each

    large = {k: n for k, n in counts.items() if small < k < capacity}
    grouped = group_sizes(large, groups) if large else []
    patterns = size_patterns([size for size, _ in grouped],
                             [sum(large[k] for k in ks) for _, ks in grouped], capacity) if grouped else []
    if counts.get(capacity):
        place(capacity, counts[capacity], 1, 0, 0)
        n_sequences = counts[capacity]
    for pattern, uses in patterns:
        runs = [(n_sequences, uses, 0)]
        n_sequences += uses
        for group in np.repeat(np.arange(len(grouped)), pattern.astype(int)):
            filled = []
            for first, sequences, used in runs:
                for length in grouped[group][1]:
                    n = min(sequences, left[length])
                    if n:
                        place(length, n, 1, first, used)
                        filled.append((first, n, used + length))
                        first, sequences = first + n, sequences - n
                if sequences:
                    filled.append((first, sequences, used))
            runs = filled
        open_runs += [(capacity - used, first, n) for first, n, used in runs]
    # Best fit, longest pieces first: the tightest room that holds a piece gets it.
    heapq.heapify(open_runs)
    for length in sorted((k for k in left if left[k]), reverse=True):
        too_small = []
        while left[length]:
            while open_runs and open_runs[0][0] < length:
                too_small.append(heapq.heappop(open_runs))
            if open_runs:
                room, first, sequences = heapq.heappop(open_runs)
            else:
                room, first = capacity, n_sequences
                sequences = -(-left[length] // (capacity // length))
                n_sequences += sequences
            each = min(room // length, left[length])
            n = min(sequences, left[length] // each)
            place(length, n, each, first, capacity - room)
            too_small.append((room - each * length, first, n))
            if n < sequences:
                heapq.heappush(open_runs, (room, first + n, sequences - n))
        for run in too_small:
            heapq.heappush(open_runs, run)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int, groups: int = 96) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with their ``length``.

    Every piece is placed once; offsets within a sequence have no gaps. Equal
    rows are placed one by one. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    # At most one row per possible length: bounded by the capacity.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity, groups), PLAN_SCHEMA)
    slices = spark.createDataFrame([(k, n // RANK_SLICE_ROWS + 1) for k, n in counts.items()],
                                   "length long, slices long")
    sliced = (pieces.join(F.broadcast(slices), "length")
              .withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), "slices")).drop("slices"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("length", "slice").count()
              .select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = (sliced.withColumn("row", F.row_number().over(within) - 1)
              .join(starts, ["length", "slice"])
              .withColumn("rank", F.col("row") + F.col("before")).drop("row", "before", "slice"))
    at = F.col("rank") - F.col("from_rank")
    return (ranked.join(F.broadcast(plan), "length")
            .where((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(at / F.col("per_sequence")))
            .withColumn("offset", F.col("first_offset") + at % F.col("per_sequence") * F.col("length"))
            .select(*[c for c in pieces.columns], "sequence_id", "offset"))


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str = "byte_bpe_50k.json",
                   tokenizer_dir: str | None = None, end_id: int = 2, groups: int = 96,
                   with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the plan finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (checksum of its ids as
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` and, on request,
    ``ids``. Null and empty texts are pieces of one token; other columns of
    ``docs`` are ignored; repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(docs, capacity, tokenizer, tokenizer_dir, end_id, with_ids)
    return pack_pieces(cut_lineage(pieces), capacity, groups)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document of the corpus into training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
