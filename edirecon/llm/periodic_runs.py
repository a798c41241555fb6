"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run of period q is a stretch of words in which words q apart are equal. Seen as a table of
word positions by lag, equal words q apart are points of the diagonal of lag q, and a run is
an unbroken stretch of it. The table is never filled: each word only extends the diagonals of its earlier occurrences, and a
diagonal that breaks off is reported at once if it is long enough.

Which earlier occurrences count is what keeps this sparse. A word is looked up together with the words after
it, in windows of 16, 32, 64 ... words, and only its latest occurrence in each window length is taken. For a
lag above half a window (or up to 16) nothing is lost: a run of three periods and 24 words holds such windows, and
the latest earlier occurrence of each of them lies exactly one period back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from edirecon.llm.textbytes import encoded, runs

MIN_WORDS = 24
MIN_PERIODS = 3
SHORTEST_WINDOW = 16

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
RUN_FIELDS = [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]


def recurring(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for equal values, and which values occur more than once."""
    _, numbers, counts = np.unique(values, return_inverse=True, return_counts=True)
    return numbers, counts[numbers] > 1


def earlier_occurrences(words: np.ndarray) -> Iterator[tuple[int, list[int], list[int]]]:
    """For each window length: positions whose window occurred before, and the lag to its latest occurrence.

    Windows are named by doubling: two neighbouring windows of known names make one of twice the
    length. Only names that occur again are kept (others are -1), so the table thins out quickly.
    """
    numbers, again = recurring(words)
    names, window = np.where(again, numbers, -1), 1
    while True:
        left, right = names[:-window], names[window:]
        at = np.flatnonzero((left >= 0) & (right >= 0))
        if not len(at):
            return
        numbers, again = recurring(left[at] * len(words) + right[at])
        names, window, at, numbers = np.full(len(left), -1), 2 * window, at[again], numbers[again]
        names[at] = numbers
        if window >= SHORTEST_WINDOW:
            order = np.argsort(numbers, kind="stable")
            lags = np.zeros(len(at), np.int64)
            lags[order[1:]] = np.where(np.diff(numbers[order]) == 0, np.diff(at[order]), 0)
            wanted = (lags > (window // 2 if window > SHORTEST_WINDOW else 0)) & (lags <= window)
            yield window, at[wanted].tolist(), lags[wanted].tolist()


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least 24 words and three periods, by start and period."""
    found = []
    for window, positions, lags in earlier_occurrences(words):
        first = last = lag = -1
        for position, new_lag in zip([*positions, -1], [*lags, -1]):
            if new_lag == lag and position == last + 1:
                last = position
                continue
            length = last + window - first + lag
            if lag > 0 and length >= max(MIN_WORDS, MIN_PERIODS * lag):
                found.append((first - lag, length, lag))
            first, last, lag = position, position, new_lag
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, of each run only the first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(compress(words, np.cumsum(change[:-1]) == 0) if found else words)


def collapse_runs(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns in ``carry``, its ``runs`` and the ``collapsed`` text.

    Words are separated by ASCII white space. ``runs`` holds start, length and period in words; a run has at least
    24 words and three periods. A null or empty text has no runs and collapses to an empty text; repeated rows
    give repeated rows.
    """
    columns = docs.select(*carry, docs["text"].alias("searched_text"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], encoded(batch.column(len(carry)).to_pylist())
            for part in runs([len(text) for text in texts]):
                split = [text.split() for text in texts[part]]
                starts = np.cumsum([0, *map(len, split)])
                words = [word for text in split for word in text]
                numbers = {word: i for i, word in enumerate(set(words))}
                owners = np.repeat(np.arange(len(split)), np.diff(starts))
                per_text = [[] for _ in split]
                for start, length, period in find_runs(np.fromiter(map(numbers.get, words), np.int64) + owners * len(numbers)):
                    per_text[owners[start]].append((int(start - starts[owners[start]]), length, period))
                rows += [(found, collapse(text, found)) for text, found in zip(split, per_text)]
            named = [[dict(zip(RUN.names, run)) for run in found] for found, _ in rows]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))
            collapsed = pa.array([text for _, text in rows], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], pa.array(named, kind), collapsed],
                                             names=[*carry, "runs", "collapsed"])

    return columns.mapInArrow(searched, T.StructType([*columns.schema.fields[:-1], *RUN_FIELDS]))
