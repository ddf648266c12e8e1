"""Toxicity of documents, scored by a small convolutional network over hashed words."""

from __future__ import annotations

import copy
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corridorkit.llm.batches import with_text_columns
from corridorkit.llm.shared import unused_name

# Labelled rows of either class that the network is fitted on, at most; they come to the driver.
ROWS_PER_CLASS = 3_000
CALIBRATION_SHARE = 4  # every fourth of these sets the thresholds instead
BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
STEMS = range(3, 9)
EPOCHS, RATE, MOMENT, BLANKED = 6, 0.15, 1e-8, 0.4
REMEMBERED, WORDS_AT_A_TIME, LEAST_CALIBRATION = 300_000, 20_000, 10

# Frequent function words by which the language of a text is recognized.
FUNCTION_WORDS = {
    "en": "the of and to is was that with for this from",
    "fr": "le les des du et est une dans pour qui pas sur",
    "de": "der die das und den dem nicht ist mit ein auf",
    "es": "el los las del y por con para una se su",
}
LANGUAGE_OF = {w: i for i, known in enumerate(FUNCTION_WORDS.values(), 1) for w in known.split()}

words_of = re.compile(r"[^\W_]+").findall


def buckets(words: list[str]) -> np.ndarray:
    """Hash buckets of each word and of its stems; short words repeat their own."""
    own = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint32, len(words))
    letters = np.array([w[: max(STEMS)] for w in words], f"U{max(STEMS)}").view(np.uint32).reshape(len(words), max(STEMS))
    found, stem = [own], np.full(len(words), 2166136261, np.uint32)
    for n, letter in enumerate(letters.T, 1):
        stem = (stem ^ letter) * np.uint32(16777619)
        if n in STEMS:
            found.append(np.where(letter > 0, stem ^ stem >> np.uint32(15), own))
    return (np.stack(found, axis=1) % BUCKETS).astype(np.int64)


class TextNetwork:
    """Hashed word embeddings, filters over 1 to 3 words, the largest value of each, one output."""

    def __init__(self, seed: int = 7) -> None:
        make = np.random.default_rng(seed)
        self.table = make.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32)
        # One matrix for each width and place in the window.
        self.filters = make.normal(0, 0.5, (sum(WIDTHS), DIMENSIONS, FILTERS)).astype(np.float32)
        self.shift = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.out = make.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)
        self.known: dict[str, int] = {}

    def windows(self, parts: np.ndarray) -> Iterator[np.ndarray]:
        """Value of each filter at each place, by width; ``parts``: [word, width and place, filter].

        The text is followed by enough empty words for the widest filter.
        """
        at, n = 0, len(parts) - max(WIDTHS) + 1
        for width in WIDTHS:
            yield sum((parts[k : n + k, at + k] for k in range(1, width)), parts[:n, at])
            at += width

    def learn(self, texts: list[list[str]], toxic: np.ndarray, seed: int = 7) -> None:
        """Fit by gradient steps of single texts, scaled by their past size."""
        vocabulary = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
        hashed = np.concatenate([buckets([*vocabulary]), np.zeros((1, len(STEMS) + 1), np.int64)])
        coded = [np.array([*map(vocabulary.__getitem__, t), *[len(vocabulary)] * max(WIDTHS)]) for t in texts]
        weight = np.where(toxic == 1, len(toxic) / max(1, 2 * toxic.sum()), len(toxic) / max(1, 2 * (1 - toxic).sum()))
        past = {k: np.full_like(getattr(self, k), MOMENT) for k in ("table", "filters", "shift", "out", "bias")}
        order = np.random.default_rng(seed)

        def step(name: str, at: object, slope: np.ndarray) -> None:
            past[name][at] += slope * slope
            getattr(self, name)[at] -= RATE * slope / np.sqrt(past[name][at])

        first = np.cumsum([0, *WIDTHS])
        for _ in range(EPOCHS):
            for i in order.permutation(len(coded)):
                ids = coded[i]
                words = self.table[hashed[ids]].mean(axis=1)
                words[-max(WIDTHS) :] = 0
                words[order.random(len(words)) < BLANKED] = 0  # so that no word can rely on others beside it
                values = list(self.windows((words @ self.filters).transpose(1, 0, 2)))
                place = np.concatenate([v.argmax(axis=0) for v in values])
                value = np.concatenate([v.max(axis=0) for v in values])
                seen = np.maximum(value + self.shift, 0)
                miss = weight[i] * (1 / (1 + np.exp(-np.clip(seen @ self.out + self.bias[0], -30, 30))) - toxic[i])
                if abs(miss) < 1e-3:
                    continue
                back = miss * self.out * (seen > 0)
                step("out", slice(None), miss * seen)
                step("bias", slice(None), np.array([miss]))
                step("shift", slice(None), back)
                slopes, rows, moves = np.zeros_like(self.filters), [], []
                for w, width in enumerate(WIDTHS):
                    own = slice(w * FILTERS, (w + 1) * FILTERS)
                    for k in range(width):
                        slopes[first[w] + k] = words[place[own] + k].T * back[own]
                        rows.append(place[own] + k)
                        moves.append(self.filters[first[w] + k].T * back[own, None])
                rows, moves = np.concatenate(rows), np.concatenate(moves)
                step("filters", slice(None), slopes)
                real = (rows < len(ids) - max(WIDTHS)) & (moves != 0).any(axis=1)
                touched, where = np.unique(hashed[ids[rows[real]]], return_inverse=True)
                total = np.zeros((len(touched), DIMENSIONS), np.float32)
                np.add.at(total, where.reshape(-1), np.repeat(moves[real] / (len(STEMS) + 1), len(STEMS) + 1, axis=0))
                if len(touched):
                    step("table", touched, total)

    def remember(self, words: set[str], needed: set[str]) -> None:
        """Keep what every filter makes of each new word, and the language that the word points to.

        When there is no room left, only the words ``needed`` now are kept.
        """
        if not self.known or len(self.known) + len(words) > REMEMBERED:
            self.known, words = {"": 0}, needed
            self.parts = np.zeros((REMEMBERED, sum(WIDTHS), FILTERS), np.float32)
            self.language = np.zeros(REMEMBERED, np.int8)
        words = list(words)
        for at in range(0, len(words), 10_000):
            part = words[at : at + 10_000]
            ids = slice(len(self.known), len(self.known) + len(part))
            self.parts[ids] = (self.table[buckets(part)].mean(axis=1) @ self.filters).transpose(1, 0, 2)
            self.language[ids] = [LANGUAGE_OF.get(w, 0) for w in part]
            self.known.update(zip(part, range(ids.start, ids.stop)))

    def evidence(self, words: list[str]) -> tuple[float, int]:
        """Evidence for toxicity of a text, and its language by most function words (0: none)."""
        best, languages = np.full(len(self.out), -np.inf, np.float32), np.zeros(len(self.thresholds), np.int64)
        for at in range(0, max(1, len(words)), WORDS_AT_A_TIME):  # windows across a cut are in both parts
            part = words[at : at + WORDS_AT_A_TIME + max(WIDTHS)]
            if new := set(part).difference(self.known):
                self.remember(new, set(part))
            ids = np.array([*map(self.known.__getitem__, part), *[0] * max(WIDTHS)])
            best = np.maximum(best, np.concatenate([v.max(axis=0) for v in self.windows(self.parts[ids])]))
            languages += np.bincount(self.language[ids], minlength=len(languages))
        languages[0] = 0
        return float(np.maximum(best + self.shift, 0) @ self.out + self.bias[0]), int(languages.argmax())

    def calibrate(self, texts: list[list[str]], toxic: np.ndarray, weights: np.ndarray) -> None:
        """For each language, set the threshold with the least weight of wrongly judged texts.

        The threshold lies midway in its gap. A language in which either class has fewer than
        ``LEAST_CALIBRATION`` texts takes the threshold of all texts.
        """

        def least_wrong(values: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
            order = np.argsort(values)
            values, gain = values[order], np.where(toxic == 1, 1, -1)[order] * weights[order]
            wrong = np.concatenate([[0], np.cumsum(gain)])  # what lies below a threshold counts as clean
            edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
            return float(np.median(edges[wrong <= wrong.min() + 1e-9]))

        if len(texts):
            values, languages = map(np.array, zip(*map(self.evidence, texts)))
            self.thresholds[:] = least_wrong(values, toxic, weights) if 0 < toxic.sum() < len(toxic) else 0
            for i in range(1, len(self.thresholds)):
                own = languages == i
                if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= LEAST_CALIBRATION:
                    self.thresholds[i] = least_wrong(values[own], toxic[own], weights[own])

    def score(self, words: list[str]) -> float:
        """From 0 to 1; 0.5 at the threshold of the text's language."""
        value, spoken = self.evidence(words)
        return float(1 / (1 + np.exp(-np.clip(value - self.thresholds[spoken], -30, 30))))


def fit(documents: DataFrame, labels: DataFrame) -> TextNetwork:
    """A network fitted and calibrated on labelled documents.

    Takes at most ``ROWS_PER_CLASS`` documents of each class, chosen by a hash of their id.
    Labels other than 0 and 1 are left out, as are documents without a label.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.where("toxic = 0").orderBy(*by_hash).limit(ROWS_PER_CLASS).union(known.where("toxic = 1").orderBy(*by_hash).limit(ROWS_PER_CLASS))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id, r.toxic, r.text or ""))
    texts, toxic = [words_of((r.text or "").lower()) for r in rows], np.array([r.toxic for r in rows], np.int64)
    made, held = TextNetwork(), np.arange(len(rows)) % CALIBRATION_SHARE == 0
    made.learn([t for t, h in zip(texts, held) if not h], toxic[~held])
    weights = np.array([sizes[x] / min(sizes[x], ROWS_PER_CLASS) for x in toxic])
    made.calibrate([t for t, h in zip(texts, held) if h], toxic[held], weights[held])
    # What was remembered of words isn't sent to the tasks, but for the empty one.
    made.known, made.parts, made.language = {}, np.zeros((1, sum(WIDTHS), FILTERS), np.float32), np.zeros(1, np.int8)
    return made


def with_score(df: DataFrame, network: TextNetwork, text: str = "text", name: str = "score", keep_text: bool = False) -> DataFrame:
    """``df`` with the toxicity of each whole text; a null text counts as empty and is scored too."""
    shared = df.sparkSession.sparkContext.broadcast(network)  # of fixed size

    def prepare() -> Callable[[list[str]], tuple[list[float]]]:
        score = copy.copy(shared.value).score  # what it remembers of words goes with the task
        return lambda texts: ([score(words_of(x.lower())) for x in texts],)

    return with_text_columns(df, text, T.StructType([T.StructField(name, T.DoubleType())]), prepare, keep_text)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its key written as text; a null key does not."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document by a network that saw no label of the held-out fifth.

    ``predicted`` is 1 from a score of 0.5. Repeated rows get equal scores. Without labelled rows every
    document is scored by an unfitted network.
    """
    network = fit(documents, labels.where(~in_fold("doc_id", 5, 0)))
    scored = with_score(documents.select("doc_id", "text"), network)
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` that score below 0.5, by a network fitted on all their labels."""
    name = unused_name(documents, "toxicity")
    return with_score(documents, fit(documents, labels), name=name, keep_text=True).where(F.col(name) < 0.5).select(*documents.columns)
