"""Toxicity scores from a string-kernel support vector machine with Nyström landmarks.

The kernel compares two words by their common subsequences of three bytes, which may
have gaps; a gap lowers a subsequence's weight. A word with an inserted, dropped or changed
character so stays close to its plain form. Words broken up by signs or blanks are compared in one piece as well. Landmarks are the words that tell the toxic
from the other labelled texts best. A text is described by its closest word to each landmark,
mapped into the kernel's space by the landmarks' own kernel matrix (Nyström), and a linear
support vector machine separates the classes there. Its margin becomes a probability by a logistic fit.

Only the text is read; no other column takes part in a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon.llm.tables import keep
from edirecon.llm.textbytes import PrefixHash, encoded, flat, lower_ascii, runs, word_spans, word_table

# The machine is fitted on at most this many labelled texts, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
LANDMARKS = 160
# A landmark occurs in at least this many toxic training texts.
LANDMARK_TEXTS = 3
GAP_WEIGHT = 0.6
# Words less similar than this to a landmark say nothing about it.
LEAST_SIMILAR = 0.6
# The kernel is raised to this power (which keeps it a kernel), so that only close words count.
SHARPNESS = 8
THRESHOLD = 0.3

WHITE = word_table(b"\t\n\v\f\r ")
PUNCTUATION = word_table(bytes([*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]))
# Offsets of a subsequence's second and third byte from its first.
SHAPES = [(a, b) for a in (1, 2, 3) for b in (2, 3, 4) if a < b]
SCORES = "doc_id bigint, score double"


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 known: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Word number, code and weight of every gapped three-byte subsequence of the given words.

    With ``known``, a table over all codes, only of those it marks.
    """
    lengths = ends - starts
    word = np.repeat(np.arange(len(starts)), lengths)
    at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(len(word))
    left = ends[word] - at
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.int32)
    found = []
    for second, third in SHAPES:
        fits = np.flatnonzero(left > third)
        i = at[fits]
        code = (padded[i] << 16) | (padded[i + second] << 8) | padded[i + third]
        if known is not None:
            marked = np.flatnonzero(known[code])
            fits, code = fits[marked], code[marked]
        found.append((word[fits], code, np.full(len(fits), GAP_WEIGHT ** (third - 2))))
    return tuple(np.concatenate(part) for part in zip(*found))


def norms(word: np.ndarray, code: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """Length of each word's vector of subsequences."""
    cells, at = np.unique((word << 24) | code, return_inverse=True)
    return np.sqrt(np.maximum(np.bincount(cells >> 24, np.bincount(at, weight) ** 2, size), 1e-12))


@dataclass
class Landmarks:
    """Subsequences of the landmark words, sorted by code."""

    words: list[str]
    codes: np.ndarray = field(init=False)
    first: np.ndarray = field(init=False)
    count: np.ndarray = field(init=False)
    greatest: np.ndarray = field(init=False)
    owner: np.ndarray = field(init=False)
    weight: np.ndarray = field(init=False)
    known: np.ndarray = field(init=False)

    def __post_init__(self):
        data, starts = flat([w.encode() for w in self.words])
        word, code, weight = subsequences(data, starts[:-1], starts[1:] - 1)
        # one entry per word and code, so that the greatest weight of a code bounds what it can add
        cells, at = np.unique((code.astype(np.int64) << 32) | word, return_inverse=True)
        self.owner = cells & 0xFFFFFFFF
        self.weight = np.bincount(at, weight) / norms(word, code, weight, len(self.words))[self.owner]
        self.codes, self.first, self.count = np.unique(cells >> 32, return_index=True, return_counts=True)
        self.greatest = np.maximum.reduceat(self.weight, self.first)
        self.known = np.zeros(1 << 24, dtype=bool)
        self.known[self.codes] = True

    def similar(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words close to any landmark, and their kernel values (0 to 1) with each; small values become 0."""
        # without the cross terms of repeated subsequences, so at most the true length
        shortest = np.sqrt(sum(np.maximum(ends - starts - third, 0) * GAP_WEIGHT ** (2 * third - 4) for _, third in SHAPES) + 1e-12)
        own, code, weights = subsequences(data, starts, ends, self.known)
        entry = np.searchsorted(self.codes, code)
        # most words share too little with all landmarks together to be close to one
        most = np.bincount(own, weights * self.greatest[entry], len(starts))
        likely = np.flatnonzero(most >= LEAST_SIMILAR * shortest)
        row = np.full(len(starts), -1)
        row[likely] = np.arange(len(likely))
        left = row[own] >= 0
        own, weights, entry = row[own[left]], weights[left], entry[left]
        count = self.count[entry]
        match = np.repeat(self.first[entry] - np.cumsum(count) + count, count) + np.arange(count.sum())
        cell = np.repeat(own, count) * len(self.words) + self.owner[match]
        total = np.bincount(cell, np.repeat(weights, count) * self.weight[match], len(likely) * len(self.words))
        length = norms(*subsequences(data, starts[likely], ends[likely]), len(likely))
        values = np.minimum(total.reshape(len(likely), len(self.words)) / length[:, None], 1)
        values[values < LEAST_SIMILAR] = 0
        close = np.flatnonzero(values.any(axis=1))
        return likely[close], values[close] ** SHARPNESS


def trimmed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words without the punctuation at their ends (up to eight signs on each side)."""
    starts, ends = starts.copy(), ends.copy()
    for _ in range(8):
        ends -= PUNCTUATION[data[ends - 1]] & (ends - starts > 1)
        starts += PUNCTUATION[data[starts]] & (ends - starts > 1)
    return starts, ends


# Words with signs between their letters, and single letters set apart; any other byte counts as a letter, as it is part of one.
BROKEN_UP = re.compile(rb"[A-Za-z\x80-\xff]+(?:[!-/:-@\[-`{-~]{1,3}[A-Za-z\x80-\xff]+)+|(?<!\S)(?:[A-Za-z] ){2,}[A-Za-z](?!\S)")
NO_LETTERS = bytes([*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F), 0x20])


def with_plain_forms(text: bytes) -> bytes:
    """The text and, after it, its broken-up words in one piece, so that inserted signs cost no similarity."""
    return b" ".join([text, *(word.translate(None, NO_LETTERS) for word in BROKEN_UP.findall(text))])


def text_features(texts: list[bytes], landmarks: Landmarks) -> np.ndarray:
    """Similarity of each text's closest word to each landmark."""
    features = np.zeros((len(texts), len(landmarks.words)))
    for part in runs([len(t) for t in texts], 2 << 20):
        data, bounds = flat(list(map(with_plain_forms, texts[part])))
        data = lower_ascii(data)
        starts, ends = trimmed(data, *word_spans(data, WHITE))
        _, first, word = np.unique(PrefixHash(data).spans(starts, ends), return_index=True, return_inverse=True)
        near, rows = np.full(len(first), -1), []
        for i in range(0, len(first), 20_000):
            own = first[i:i + 20_000]
            close, values = landmarks.similar(data, starts[own], ends[own])
            near[i + close] = np.arange(len(close)) + sum(map(len, rows))
            rows.append(values)
        rows = np.concatenate(rows) if rows else np.zeros((0, len(landmarks.words)))
        hit = np.flatnonzero(near[word] >= 0) if len(word) else np.zeros(0, dtype=np.int64)
        text = np.searchsorted(bounds, starts[hit], "right") - 1
        pairs = np.unique(text * max(1, len(rows)) + near[word[hit]])
        np.maximum.at(features, part.start + pairs // max(1, len(rows)), rows[pairs % max(1, len(rows))])
    return features


def fitted_margin(features: np.ndarray, toxic: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Weights (the last one is the offset) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    sign = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(toxic) * cost
    keep_small = np.eye(x.shape[1])
    keep_small[-1, -1] = 1e-3

    def loss(w: np.ndarray) -> float:
        return w @ keep_small @ w + share @ np.maximum(0, 1 - sign * (x @ w)) ** 2

    weights = np.zeros(x.shape[1])
    for _ in range(100):
        active = sign * (x @ weights) < 1
        own = x[active] * share[active, None]
        step = np.linalg.solve(keep_small + own.T @ x[active], own.T @ sign[active]) - weights
        before, size = loss(weights), 1.0
        while loss(weights + size * step) > before and size > 1e-6:
            size /= 2
        weights = weights + size * step
        if before - loss(weights) < 1e-9 * before:
            break
    return weights


def fitted_logistic(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities."""
    many, few = (~toxic).sum(), toxic.sum()
    target = np.where(toxic, (few + 1) / (few + 2), 1 / (many + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    a = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * a)
        a = a - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return max(float(a[0]), 1e-6), float(a[1])


@dataclass
class ToxicityModel:
    """Landmark words and what turns their similarities into a probability."""

    words: list[str]
    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def score(self, texts: list[bytes], landmarks: Landmarks | None) -> np.ndarray:
        margin = np.full(len(texts), self.offset)
        if landmarks:
            margin = margin + text_features(texts, landmarks) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def landmark_words(training: DataFrame) -> list[str]:
    """The words whose presence speaks most for the toxic class."""
    totals = training.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]{3,40}"), F.lit(0)))
    toxic, other = totals["toxic"] or 0, (totals["all"] or 0) - (totals["toxic"] or 0)
    share, rest = F.col("toxic") / max(1, toxic), (F.col("all") - F.col("toxic")) / max(1, other)
    spread = F.sqrt((share * (1 - share) + 1 / (toxic + 1)) / max(1, toxic) + (rest * (1 - rest) + 1 / (other + 1)) / max(1, other))
    counts = (training.select("toxic", F.explode(words).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).where(F.col("toxic") >= LANDMARK_TEXTS))
    best = (counts.withColumn("gain", (share - rest) / spread).where((F.col("gain") > 2) & (share > 4 * rest))
            .orderBy(F.desc("gain"), "word").limit(LANDMARKS))
    return [row["word"] for row in best.collect()]


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents; labels are doc_id and toxic (0 or 1).

    A document with several labels counts as toxic if one says so. Without both classes
    in the labels, every text gets the share of toxic labels.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("labelled"))
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(rows))
    training = keep(docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled"])
                    .select(chosen["toxic"], F.coalesce(docs["text"], F.lit("")).alias("text")), "toxicity-training")
    words = landmark_words(training)
    size = len(words)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        landmarks = Landmarks(words)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "features": list(text_features(encoded(batch["text"]), landmarks))})

    if not words:
        share = training.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel([], np.zeros(0), 0.0, 1.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    table = training.mapInPandas(features, "toxic int, features array<double>").toPandas()
    toxic = table["toxic"].to_numpy() == 1
    data, starts = flat([w.encode() for w in words])
    _, among = Landmarks(words).similar(data, starts[:-1], starts[1:] - 1)
    values, vectors = np.linalg.eigh((among + among.T) / 2 + 1e-3 * np.eye(size))
    root = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
    mapped = np.stack(table["features"]) @ root
    weights = fitted_margin(mapped, toxic)
    slope, shift = fitted_logistic(mapped @ weights[:-1] + weights[-1], toxic)
    return ToxicityModel(words, root @ weights[:-1], float(weights[-1]), slope, shift)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document; null and empty texts get that of a text without known words."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        landmarks = Landmarks(model.words) if model.words else None
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": model.score(encoded(batch["text"]), landmarks)})

    return docs.select("doc_id", "text").mapInPandas(compute, SCORES)


def acceptable(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``; columns stay as they are."""
    text = docs.columns.index("text")

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(model.words) if model.words else None
        for batch in batches:
            scores = model.score(encoded(batch.column(text).to_pylist()), landmarks)
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(filtered, docs.schema)
