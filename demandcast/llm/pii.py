"""Personal data in texts: fixed patterns and a conditional random field.

Patterns find data in its usual form. A linear-chain conditional random field
over the shapes of words and numbers finds data written otherwise, such as
telephone numbers without a country code. It is trained from a small table of
labelled lines and decodes many lines at once (Viterbi over arrays).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
# A match can only begin at the first digit of a run, so a long run is tried once.
IP_FROM_RUN = re.compile(r"(?<![0-9])" + IP.pattern)
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Sentences for training, invented; {} takes personal data of any kind, each # a digit.
SENTENCES = """
Call me on {} after lunch.
Our office: {}, open until 6.
Fax or mail: {}
You can reach Ann at {} today
Please use {} and ask for the desk, room ##.
the one we have is {} as before
{} is what the file says.
{} - answered within # days
Write to ({}) for details.
Ask for "{}" at the door; it is new since 20##.
Old: {}; new: {}.
* {}
- {}
She has {} (old) and {} (new)
Contact {} or {} by # May 20##.
Blocked {} twice at ##:##
Paid with {}, thank you: ##.## in all.
Order ###### was sent to {} on 20##-##-##.
name=Kim; contact={}; visits=##
""".strip().split("\n")
PLAIN_SENTENCES = """
In 20## we sold #,### units, ##% more than in 19##.
The meeting is on 20##-##-## at ##:## in room ###.
Version #.##.# fixes ## errors; see page ###.
Release #.#.# of 20## follows #.#.#.
Order ######## has # items for ##.## each.
Chapter #.# lists #### words (about ## pages).
It took ##-## minutes and cost $ #,###.## in all.
Between 19##-19## and 19##-19## the town lost #,### people.
Part no. ###-## fits models ###, ### and ###.
The score was #-# (#-#) after ## minutes.
Add ### g flour, # eggs and ### ml milk.
Meet us (at noon) on ##/##/20## [at the gate].
Rows ### ### and ### ### are empty.
The sum of ##.## and ###.### is ###.###
ISBN ###-#-##-######-#, ### pages, 20##
Lot ##########, shelf ##, ##.##.20##
@kim wrote ## notes @ # each.
Serial ####-###-## (####) from ####
""".strip().split("\n")
PHONE_FORMS = ["(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "(0##) ### ####", "(0##) ###-####",
               "0### ### ###", "+1 (###) ###-####", "+## ## #### ####", "+## ### ### ###"]
CARD_FORMS = ["#### #### #### ####", "####-####-####-####", "####.####.####.####", "################", "#### ###### #####"]
MAIL_SIGNS = ["@", "@", " @ ", " (at) ", " [at] "]
MAIL_NAMES = ["jo", "ann.lee", "kim_r", "sales", "info", "M.Brown", "web-team", "ops7", "lee+news"]
MAIL_HOSTS = ["example.com", "example.org", "mail.example.net", "my-shop.example", "EXAMPLE.COM"]
TRAINING_LINES = 300


def with_digits(form: str, random: np.random.Generator) -> str:
    """The form with a random digit for each #."""
    return re.sub("#", lambda _: str(random.integers(10)), form)


def invented(kind: str, random: np.random.Generator) -> str:
    """Made-up personal data of a kind, in one of its usual forms."""
    if kind == "email":
        return "".join(map(random.choice, (MAIL_NAMES, MAIL_SIGNS, MAIL_HOSTS)))
    if kind == "ip":
        return ".".join(map(str, random.integers(0, 256, 4)))
    if kind == "phone":
        return with_digits(random.choice(PHONE_FORMS), random)
    start = with_digits(random.choice(CARD_FORMS), random)[:-1]
    return next(start + last for last in "0123456789" if passes_luhn(re.sub("[^0-9]", "", start + last)))


def labelled_lines(n: int = TRAINING_LINES, sentences: list[str] = SENTENCES, plain: list[str] = PLAIN_SENTENCES,
                   seed: int = 1) -> list[str]:
    """Lines in which [kind:text] marks personal data; every third line has none."""
    random = np.random.default_rng(seed)
    lines = []
    for k in range(n):
        line = with_digits(random.choice(sentences if k % 3 else plain), random)
        mark = lambda _: "[{}:{}]".format(kind := random.choice(KINDS), invented(kind, random))
        lines.append(re.sub(r"\{\}", mark, line))
    return lines


TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)
OFFSETS = (-3, -2, -1, 0, 1, 2, 3)
SHAPES = 64
LABELS = ["other", *KINDS]
# Lines with neither a digit nor one of these signs hold no personal data of these kinds.
CANDIDATE_SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]")


def shape(token: str) -> int:
    """Number of a token's shape: digits by their count, letters by case and length, signs as they are."""
    if token.isspace():
        return 1
    if token[0].isdigit():
        return 2 + min(len(token), 17)
    if token.isalpha():
        if token.lower() == "at":
            return 20
        return 21 + 3 * min(len(token), 4) + (token[0].isupper()) + (token.isupper() and len(token) > 1)
    return 40 + "@.-+()[]/,:;$%".find(token) + 1


def context_shapes(shapes: np.ndarray) -> np.ndarray:
    """For padded rows of shapes (0: none), the shapes around each token by offset."""
    reach = max(OFFSETS)
    padded = np.pad(shapes, ((0, 0), (reach, reach)))
    return np.stack([padded[:, reach + k:reach + k + shapes.shape[1]] for k in OFFSETS], axis=2)


def token_scores(shapes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Label scores of each token: the sum of the weights of the shapes around it."""
    return weights[np.arange(len(OFFSETS)), context_shapes(shapes)].sum(2)


def _soft(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def train_field(examples: list[str], steps: int = 250, rate: float = 0.1,
                penalty: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights of shapes and of label changes that make the labelled lines most likely (Adam)."""
    rows, truth = [], []
    for line in examples:
        shapes, labels = [], []
        for kind, marked, plain in re.findall(r"\[(email|ip|card|phone):((?:\[at\]|[^\]])+)\]|([^\[]+|\[)", line):
            for token in TOKEN.findall(marked or plain):
                shapes.append(shape(token))
                labels.append(LABELS.index(kind) if kind else 0)
        rows.append(shapes)
        truth.append(labels)
    width = max(map(len, rows))
    shapes = np.array([row + [0] * (width - len(row)) for row in rows])
    gold = np.array([row + [0] * (width - len(row)) for row in truth])
    around, n, labels = context_shapes(shapes), len(LABELS), np.eye(len(LABELS))
    weights, change = np.zeros((len(OFFSETS), SHAPES, n)), np.zeros((n, n))
    state = [np.zeros_like(x) for x in (weights, weights, change, change)]
    for step in range(1, steps + 1):
        scores = token_scores(shapes, weights)
        ahead, behind = [scores[:, 0]], [np.zeros((len(rows), n))]
        for k in range(1, width):
            ahead.append(_soft(ahead[-1][:, :, None] + change, 1) + scores[:, k])
            behind.append(_soft((behind[-1] + scores[:, width - k])[:, None, :] + change, 2))
        behind = behind[::-1]
        total = _soft(ahead[-1], 1)
        expected = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None, None])
        error = labels[gold] - expected
        slope = np.zeros_like(weights)
        for k in range(len(OFFSETS)):
            for label in range(n):
                slope[k, :, label] = np.bincount(around[:, :, k].ravel(), error[:, :, label].ravel(), SHAPES)
        slope_change = np.zeros_like(change)
        for k in range(1, width):
            pair = np.exp(ahead[k - 1][:, :, None] + change + (scores[:, k] + behind[k])[:, None, :]
                          - total[:, None, None])
            slope_change += np.einsum("bi,bj->ij", labels[gold[:, k - 1]], labels[gold[:, k]]) - pair.sum(0)
        for k, (value, gradient) in enumerate(((weights, slope), (change, slope_change))):
            gradient = gradient - penalty * value
            state[2 * k] = 0.9 * state[2 * k] + 0.1 * gradient
            state[2 * k + 1] = 0.99 * state[2 * k + 1] + 0.01 * gradient ** 2
            value += (rate * state[2 * k] / (1 - 0.9 ** step)
                      / (np.sqrt(state[2 * k + 1] / (1 - 0.99 ** step)) + 1e-8))
    return weights, change


def best_labels(shapes: np.ndarray, weights: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The most likely labels of padded rows of shapes (Viterbi for all rows at once)."""
    scores = token_scores(shapes, weights)
    value, back = scores[:, 0], []
    for k in range(1, shapes.shape[1]):
        options = value[:, :, None] + change
        back.append(options.argmax(1))
        value = options.max(1) + scores[:, k]
    labels = [value.argmax(1)]
    for choice in reversed(back):
        labels.append(choice[np.arange(len(choice)), labels[-1]])
    return np.stack(labels[::-1], axis=1)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether a string has the digits or signs that data of its kind must have."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "email":
        return "." in text and bool(re.search(r"@|[(\[]at[)\]]", text))
    if kind == "ip":
        return bool(IP.fullmatch(text)) and all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in text.split("."))
    if re.search(r"[^0-9+(). /-]", text):
        return False
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def email_matches(text: str) -> Iterator[re.Match]:
    """Leftmost matches of EMAIL that do not overlap, found from each @ backwards.

    So a long run of letters without an @ is never searched.
    """
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in EMAIL_NAME:
            start -= 1
        match = EMAIL.match(text, start) if start < sign else None
        if match:
            yield match
            done = match.end()
        sign = text.find("@", max(sign + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all pattern matches that are plausible."""
    found = [(0, m.start(), m.end()) for m in email_matches(text)]
    for number, pattern, sign in ((1, IP_FROM_RUN, "."), (2, CARD, ""), (3, PHONE, "+")):
        if sign in text:
            found += [(number, m.start(), m.end()) for m in pattern.finditer(text) if plausible(KINDS[number], m[0])]
    return found


def field_spans(texts: list[str], weights: np.ndarray, change: np.ndarray,
                max_cells: int = 500_000) -> list[list[tuple[int, int, int]]]:
    """Spans that the field finds in each text, line by line, if they are plausible."""
    lines = []
    for k, text in enumerate(texts):
        sign = CANDIDATE_SIGN.search(text)
        while sign:  # the whole line around the sign, then the next line with one
            start = text.rfind("\n", 0, sign.start()) + 1
            end = text.find("\n", sign.end())
            end = len(text) if end < 0 else end
            lines.append((k, start, TOKEN.findall(text[start:end])))
            sign = CANDIDATE_SIGN.search(text, end)
    lines.sort(key=lambda line: len(line[2]))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    while lines:  # lines of about equal length together, padded to the longest
        width = len(lines[-1][2])
        batch = lines[-max(1, max_cells // width):]
        del lines[-len(batch):]
        shapes = np.zeros((len(batch), width), "i8")
        for row, (_, _, tokens) in zip(shapes, batch):
            row[:len(tokens)] = [shape(token) for token in tokens]
        for (k, start, tokens), labels in zip(batch, best_labels(shapes, weights, change)):
            if not labels[:len(tokens)].any():
                continue
            places = start + np.r_[0, np.cumsum([len(token) for token in tokens])]
            turns = np.flatnonzero(np.diff(labels[:len(tokens)], prepend=0, append=0))
            for first, last in zip(turns[:-1], turns[1:]):
                if labels[first]:
                    piece = texts[k][places[first]:places[last]]
                    begin = int(places[first]) + len(piece) - len(piece.lstrip())
                    end, kind = begin + len(piece.strip()), int(labels[first]) - 1
                    whole = not texts[k][max(begin - 1, 0):begin].isalnum() and not texts[k][end:end + 1].isalnum()
                    if whole and plausible(KINDS[kind], texts[k][begin:end]):
                        found[k].append((kind, begin, end))
    return found


def find_personal_data(docs: DataFrame, examples: list[str] | None = None) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns per row of ``docs``: ``doc_id``, ``base`` (pattern matches) and
    ``spans`` (also what the field adds where no pattern matched), arrays of
    (``kind``, ``start``, ``end``) by kind as in KINDS, then start; places are
    in characters, the end exclusive. Null and empty texts have none; other
    columns are ignored. The field is trained once, on ``examples``
    (by default ``labelled_lines()``).
    """
    weights, change = train_field(labelled_lines() if examples is None else examples)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [text or "" for text in frame["text"]]
            base, spans = [], []
            for text, added in zip(texts, field_spans(texts, weights, change)):
                own = sorted(pattern_spans(text))
                new = [s for s in added if not any(s[1] < end and start < s[2] for _, start, end in own)]
                for rows, found in ((base, own), (spans, sorted(own + new))):
                    rows.append([{"kind": KINDS[k], "start": start, "end": end} for k, start, end in found])
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "base": base, "spans": spans})

    span = "array<struct<kind:string,start:int,end:int>>"
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(find, f"doc_id long, base {span}, spans {span}"))


def span_text(spans: str) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the corpus, with counts per kind and a digest."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text("base"), 256).alias("base_sha256"),
                        span_text("spans").alias("spans"))
