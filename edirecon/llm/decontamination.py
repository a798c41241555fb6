"""Benchmark decontamination by winnowing.

A window is ten consecutive words of a benchmark item (all its words, if it has
fewer). Of the six 5-word grams in each window only the one with the smallest hash is kept
as a fingerprint, in documents as in items, so every shared window shares a fingerprint.
Documents look their fingerprints up in those of the benchmark, and each hit is extended
to the windows around it, which are compared word by word. Items with fewer than ten words are one
gram, kept as it is.

The benchmark is handled in blocks of at most ``BLOCK_BYTES`` of text, each sent to the
tasks as sorted arrays: the size of what is broadcast has a bound whatever the
benchmark's size, and documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon.llm.textbytes import PrefixHash, encoded, flat, lower_ascii, mix, runs, word_spans, word_table

WINDOW = 10
GRAM = 5
BLOCK_BYTES = 32 << 20

SEPARATORS = word_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
HITS = "doc_id bigint, n_words bigint, hits array<bigint>, items array<bigint>"


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the index of each text's first word (and the end)."""
    data, starts = flat(texts)
    data = lower_ascii(data)
    begins, ends = word_spans(data, SEPARATORS)
    return PrefixHash(data).spans(begins, ends), np.searchsorted(begins, starts)


def grams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on."""
    total = np.zeros(max(0, len(words) - length + 1), dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(total)]
    return mix(total)


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``window`` consecutive ones."""
    if window == 1 or len(hashes) < window:
        return np.arange(len(hashes)) if window == 1 else np.zeros(0, dtype=np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).min(axis=1)
    chosen = np.zeros(len(hashes), dtype=bool)
    for i in range(window):
        chosen[i:i + len(least)] |= hashes[i:i + len(least)] == least
    return np.flatnonzero(chosen)


@dataclass
class Fingerprints:
    """Fingerprints of the windows of one length, sorted by hash."""

    length: int          # words in a window
    gram: int            # words in a fingerprint
    words: np.ndarray    # word hashes of all items
    first: np.ndarray    # per fingerprint: index of its item's first word
    end: np.ndarray      # ... and behind its last word
    item: np.ndarray
    at: np.ndarray       # index of the fingerprint's first word
    hashes: np.ndarray

    @property
    def steps(self) -> int:
        """Number of grams in a window."""
        return self.length - self.gram + 1


def benchmark_fingerprints(items: list[tuple[int, str]]) -> list[Fingerprints]:
    """Fingerprints of all items, one set for each window length that occurs."""
    words, bounds = hashed_words(encoded([text for _, text in items]))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for (item, _), first, end in zip(items, bounds[:-1].tolist(), bounds[1:].tolist()):
        if end > first:
            found.setdefault(min(WINDOW, end - first), []).append((item, first, end))
    result = []
    for length, members in found.items():
        gram = GRAM if length == WINDOW else length
        parts = []
        for item, first, end in members:
            hashes = grams(words[first:end], gram)
            at = winnowed(hashes, length - gram + 1)
            parts.append(np.stack([np.full(len(at), first), np.full(len(at), end), np.full(len(at), item), first + at,
                                   hashes[at].view(np.int64)]))
        first, end, item, at, hashes = np.concatenate(parts, axis=1)
        order = np.argsort(hashes.view(np.uint64), kind="stable")
        result.append(Fingerprints(length, gram, words, first[order], end[order], item[order], at[order],
                                   hashes.view(np.uint64)[order]))
    return result


def found_windows(words: np.ndarray, bounds: np.ndarray, prints: Fingerprints) -> tuple[np.ndarray, np.ndarray]:
    """First word in the documents and item of every window that occurs."""
    hashes = grams(words, prints.gram)
    chosen = winnowed(hashes, prints.steps)
    low = np.searchsorted(prints.hashes, hashes[chosen], "left")
    count = np.searchsorted(prints.hashes, hashes[chosen], "right") - low
    at = np.repeat(chosen, count)
    match = np.repeat(low, count) + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    text = np.searchsorted(bounds, at, "right") - 1
    starts, items = [], []
    for back in range(prints.steps):
        here, there = at - back, prints.at[match] - back
        fits = ((here >= bounds[text]) & (here + prints.length <= bounds[text + 1])
                & (there >= prints.first[match]) & (there + prints.length <= prints.end[match]))
        here, there, item = here[fits], there[fits], prints.item[match][fits]
        for i in range(prints.length):
            same = words[here + i] == prints.words[there + i]
            here, there, item = here[same], there[same], item[same]
        starts.append(here)
        items.append(item)
    return np.concatenate(starts), np.concatenate(items)


def _scan(batches: Iterator[pd.DataFrame], block) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = encoded(batch["text"])
        for part in runs([len(t) for t in texts]):
            words, bounds = hashed_words(texts[part])
            hit = np.zeros(len(words) + 1, dtype=bool)
            pairs = []
            for prints in block.value:
                starts, items = found_windows(words, bounds, prints)
                for i in range(prints.length):
                    hit[starts + i] = True
                pairs.append(np.stack([np.searchsorted(bounds, starts, "right") - 1, items], axis=1))
            pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), dtype=np.int64)
            hits = np.flatnonzero(hit)
            cut = np.searchsorted(hits, bounds)
            own = np.searchsorted(pairs[:, 0], np.arange(len(bounds)))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[part].astype("Int64").to_numpy(dtype=object, na_value=None),
                "n_words": np.diff(bounds),
                "hits": [hits[a:b] - first for a, b, first in zip(cut, cut[1:], bounds)],
                "items": [pairs[a:b, 1] for a, b in zip(own, own[1:])]})


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``n_items``
    the items with such windows; their ids, sorted as strings and joined by commas, are hashed in
    ``items_sha256``. Null and empty texts have no words; items without words or id match nothing.
    If the benchmark takes several blocks, rows that repeat a doc_id become one.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number) if blocks > 1 else items
        block = spark.sparkContext.broadcast(benchmark_fingerprints([tuple(row) for row in own.collect()]))
        hits = docs.select("doc_id", "text").mapInPandas(lambda it, b=block: _scan(it, b), HITS)
        found = hits if found is None else found.union(hits)
    if blocks > 1:
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
