"""Scoring texts with a byte model by context-tree weighting, beside a word-frequency baseline.

Every byte is coded as eight binary decisions. For each decision and each context (the last
0 to ``DEPTH`` bytes) a Krichevsky-Trofimov estimator counts what followed. Context-tree weighting mixes the
estimates of all depths: a context's weight against its longer contexts is how well
either coded the training texts. The result is the code length of a text in decimal logarithms.

The counts cover all training texts, and every context is kept, however rare. Spark sums the counts of byte
strings and deals them out by the last ``SHARED`` bytes of their context; each task mixes the longer contexts of its
strings, and tables with one row per context and decision mix the shorter ones. So the model grows with the corpus
and no process holds it whole. The texts lie in compressed blocks; the byte strings that
occur in each part of them are joined with their probabilities, which then return to that part.

The baseline adds up log10((c + 0.1) / (N + 0.1 (V + 1))) over the words and the end of a text. The
``FREQUENT`` most frequent words are looked up in the tasks; all others are joined with the table of counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edirecon.llm.repeated_strings import stored_blocks
from edirecon.llm.tables import keep
from edirecon.llm.textbytes import PrefixHash, encoded, flat, lower_ascii, runs, word_spans, word_table

DEPTH = 5
FREQUENT = 1 << 18
WHITE = word_table(b"\t\n\v\f\r ")
# Texts lie this far apart, so that no context reaches into the previous text; a line feed codes the end.
GAP = b"\n" * DEPTH
END = np.uint64(0)
# Contexts longer than this are worked out beside each other within a task.
SHARED = 3
SLICE_STRINGS = 1 << 19

PARTS = ("row bigint, doc_id bigint, word bigint, times bigint, n_tokens bigint, n_known bigint, "
         "base double, score double")
CONTEXTS = "context bigint, node int, zeros bigint, ones bigint, weight double, coded double"


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word and of the end of every text."""
    starts, ends = word_spans(data, WHITE)
    texts = np.arange(len(bounds) - 1)
    return (np.concatenate([PrefixHash(data).spans(starts, ends), np.full(len(texts), END)]),
            np.concatenate([np.searchsorted(bounds, starts, "right") - 1, texts]))


def byte_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and the ``DEPTH`` bytes before it as one number, and the text it belongs to; ends included."""
    padded = np.concatenate([np.frombuffer(GAP, dtype=np.uint8), data]).astype(np.uint64)
    codes = np.zeros(len(data), dtype=np.uint64)
    for i in range(DEPTH + 1):
        codes = (codes << np.uint64(8)) | padded[i:i + len(data)]
    lengths = np.diff(bounds) - len(GAP) + 1
    text = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(text)) + np.repeat(bounds[:-1] - np.cumsum(lengths) + lengths, lengths)
    return codes[at], text


def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words in the texts of each batch."""
    for batch in batches:
        texts = encoded(batch["text"])
        for part in runs([len(t) for t in texts], 4 << 20):
            data, bounds = flat(texts[part], GAP)
            keys, times = np.unique(word_hashes(lower_ascii(data), bounds)[0], return_counts=True)
            yield pd.DataFrame({"key": keys.view(np.int64), "times": times})


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the greatest ``times``, at most ``most`` of them; rows that tie stay or go together."""
    sizes = counts.groupBy("times").count().orderBy(F.desc("times")).limit(most).toPandas()
    fits = sizes["times"][sizes["count"].cumsum() <= most]
    return counts.where(F.col("times") >= (int(fits.iloc[-1]) if len(fits) else np.iinfo(np.int64).max))


def log_gamma(x, log: Callable):
    """Logarithm of the gamma function for positive numbers: columns with ``F.log``, arrays with ``np.log``."""
    shifted = x + 6
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return ((shifted - 0.5) * log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + 1 / (12 * shifted)
            - 1 / (360 * shifted ** 3) + 1 / (1260 * shifted ** 5) - log(product))


def code_length(zeros, ones, log: Callable):
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5, log) + log_gamma(ones + 0.5, log) - log_gamma(zeros + ones + 1.0, log) - math.log(math.pi)


class Nodes(NamedTuple):
    """Contexts of one length with a decision each. ``at`` tells where each row of the next longer contexts went."""

    codes: np.ndarray
    at: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weight: np.ndarray
    coded: np.ndarray


def long_contexts(keys: np.ndarray, times: np.ndarray, level: int) -> list[Nodes]:
    """Nodes of the decision after ``level`` bits of the last byte, from ``DEPTH`` bytes of context to ``SHARED``.

    A code is the context followed by those bits.
    """
    bit = (keys >> np.uint64(7 - level)) & np.uint64(1)
    codes, zeros, ones, coded = keys >> np.uint64(8 - level), np.where(bit, 0, times), np.where(bit, times, 0), None
    found = []
    for depth in range(DEPTH, SHARED - 1, -1):
        codes, at = np.unique(codes & np.uint64((1 << 8 * depth + level) - 1), return_inverse=True)
        zeros, ones = np.bincount(at, zeros), np.bincount(at, ones)
        alone = code_length(zeros, ones, np.log)
        if depth == DEPTH:
            weight, coded = np.ones(len(codes)), alone
        else:
            both = np.logaddexp(alone, np.bincount(at, coded))
            weight, coded = np.exp(alone - both), both - math.log(2)
        found.append(Nodes(codes, at, zeros, ones, weight, coded))
    return found


def slice_contexts(strings: pd.DataFrame) -> pd.DataFrame:
    """Nodes with ``SHARED`` bytes of context, from all strings that end in these contexts."""
    keys, times = strings["key"].to_numpy().view(np.uint64), strings["times"].to_numpy()
    rows = []
    for level in range(8):
        nodes = long_contexts(keys, times, level)[-1]
        rows.append(pd.DataFrame({"context": (nodes.codes >> np.uint64(level)).view(np.int64),
                                  "node": (nodes.codes & np.uint64((1 << level) - 1)).astype(np.int32) + (1 << level),
                                  "zeros": nodes.zeros.astype(np.int64), "ones": nodes.ones.astype(np.int64),
                                  "weight": nodes.weight, "coded": nodes.coded}))
    return pd.concat(rows)


def slice_chances(strings: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
    """key and log10 probability of its last byte, given what the contexts up to ``SHARED`` bytes have mixed."""
    keys, times = strings["key"].to_numpy().view(np.uint64), strings["times"].to_numpy()
    chance = np.zeros(len(keys))
    for level in range(8):
        *longer, nodes = long_contexts(keys, times, level)
        own = shared[(shared["node"].to_numpy() >> level) == 1]
        codes = (own["context"].to_numpy() << level) + own["node"].to_numpy() - (1 << level)
        order = np.argsort(codes)
        order = order[np.searchsorted(codes[order], nodes.codes.view(np.int64))]
        mixed, left, final = (own[name].to_numpy()[order] for name in ("mixed", "left", "final"))
        at = nodes.at
        for nodes in reversed(longer):
            mixed, left, final = mixed[at], left[at], final[at]
            one = (nodes.ones + 0.5) / (nodes.zeros + nodes.ones + 1)
            final = np.where(nodes.zeros + nodes.ones > 0, mixed + left * one, final)
            mixed, left, at = mixed + left * nodes.weight * one, left * (1 - nodes.weight), nodes.at
        bit = (keys >> np.uint64(7 - level)) & np.uint64(1)
        chance += np.log10(np.where(bit, final[at], 1 - final[at]))
    return pd.DataFrame({"key": strings["key"], "chance": chance})


def probabilities(strings: DataFrame) -> DataFrame:
    """key and log10 probability of the last byte of each string after the bytes before it.

    ``strings`` has each string once (key) and how often the training texts hold it (times, may be 0). Strings whose
    last ``SHARED`` bytes of context agree meet in one slice, which works out all longer contexts; there are at most 2^24 of
    them for a context, whatever the size of the corpus. Only the shorter contexts are tables of their own.
    """
    slices = strings.count() // SLICE_STRINGS + 1
    suffix = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    dealt = strings.select("key", "times", F.pmod(F.xxhash64(suffix), F.lit(slices)).alias("slice"))
    n = F.col("zeros") + F.col("ones")
    alone = code_length(F.col("zeros"), F.col("ones"), F.log)
    both = F.greatest("alone", "below") + F.log1p(F.exp(-F.abs(F.col("alone") - F.col("below"))))
    # from the longer contexts to none: how well a context codes its bytes, alone and with its longer ones
    depths = [keep(dealt.groupBy("slice").applyInPandas(slice_contexts, CONTEXTS), "contexts")]
    for depth in range(SHARED - 1, -1, -1):
        shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * depth) - 1))
        summed = (depths[-1].groupBy(shorter.alias("context"), "node")
                  .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("below")))
        depths.append(keep(summed.withColumn("alone", alone).withColumn("both", both)
                           .select("context", "node", "zeros", "ones", F.exp(F.col("alone") - F.col("both")).alias("weight"),
                                   (F.col("both") - math.log(2)).alias("coded")), "contexts"))
    # and back: each context adds its estimate by its weight; the longest one that was seen takes what is left
    one = (F.col("ones") + 0.5) / (n + 1)
    mixed, left, weight = F.col("mixed"), F.col("left"), F.col("weight")
    passed = [(mixed + left * weight * one).alias("mixed"), (left * (1 - weight)).alias("left"), "final"]
    above = depths.pop().withColumns({"mixed": F.lit(0.0), "left": F.lit(1.0), "final": one}).select("context", "node", *passed)
    for depth in range(SHARED):
        before = above.withColumnsRenamed({"context": "shorter", "node": "same", "final": "before"})
        own = depths.pop()
        above = (own.join(before, (own["context"].bitwiseAND(F.lit((1 << 8 * depth) - 1)) == before["shorter"]) & (own["node"] == before["same"]))
                 .withColumn("final", F.when(n > 0, mixed + left * one).otherwise(F.col("before"))).select("context", "node", *passed))
    shared = above.withColumn("slice", F.pmod(F.xxhash64("context"), F.lit(slices)))
    return dealt.groupBy("slice").cogroup(shared.groupBy("slice")).applyInPandas(slice_chances, "key bigint, chance double")


class Places:
    """Finds byte strings in a sorted list without sorting them, by a table of hashed places."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(62 - len(keys).bit_length())
        self.table = np.zeros(1 << 64 - int(self.shift), dtype=np.int32)
        self.table[self._slots(keys)] = np.arange(len(keys))

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Place of each code; any place for a code that is not in the list."""
        places = self.table[self._slots(codes)]
        missed = np.flatnonzero(self.keys[places] != codes)
        places[missed] = np.minimum(np.searchsorted(self.keys, codes[missed]), len(self.keys) - 1)
        return places


def block_codes(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of a block's texts; string and text number of each byte."""
    ids, sizes = (np.frombuffer(column, dtype=np.int64) for column in (block.ids, block.sizes))
    raw = zstandard.decompress(block.texts) if block.n_bytes else b""
    data, bounds = flat([raw[end - size:end] for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist())], GAP)
    return ids, *byte_codes(lower_ascii(data), bounds)


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their times."""
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, times, len(keys)).astype(np.int64)


def part_strings(blocks: pd.DataFrame) -> pd.DataFrame:
    """Distinct byte strings of a part and how often its training texts (odd row numbers) hold them."""
    keys, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    new, waiting, places = [], 0, None
    for i, block in enumerate(blocks.itertuples(), start=1):
        ids, codes, text = block_codes(block)
        training = (ids & 1)[text]
        if places is not None:
            at = places.find(codes)
            known = keys[at] == codes
            times += np.bincount(at[known], training[known], len(keys)).astype(np.int64)
            codes, training = codes[~known], training[~known]
        new.append(summed(codes, training))
        waiting += len(new[-1][0])
        if waiting > len(keys) // 4 or i == len(blocks):
            keys, times = summed(np.concatenate([keys, *[n[0] for n in new]]), np.concatenate([times, *[n[1] for n in new]]))
            new, waiting, places = [], 0, Places(keys)
    return pd.DataFrame({"part": blocks["part"].iloc[0], "key": keys.view(np.int64), "times": times})


def part_scores(blocks: pd.DataFrame, chances: pd.DataFrame) -> pd.DataFrame:
    """Log probability of each text of a part."""
    order = np.argsort(chances["key"].to_numpy())
    places, logs = Places(chances["key"].to_numpy()[order].view(np.uint64)), chances["chance"].to_numpy()[order]
    rows = [pd.DataFrame({"row": np.zeros(0, np.int64), "score": np.zeros(0)})]
    for block in blocks.itertuples():
        ids, codes, text = block_codes(block)
        rows.append(pd.DataFrame({"row": ids, "score": np.bincount(text, logs[places.find(codes)], len(ids))}))
    return pd.concat(rows)


def byte_scores(texts: DataFrame) -> DataFrame:
    """row and score of every text; ``texts`` has row and text, and learns from the texts with odd row numbers."""
    blocks = stored_blocks(texts.select(F.col("row").alias("doc_id"), "text"))
    strings = keep(blocks.groupBy("part").applyInPandas(part_strings, "part int, key bigint, times bigint"), "byte-strings")
    chances = probabilities(keep(strings.groupBy("key").agg(F.sum("times").alias("times")), "string-counts"))
    own = strings.select("part", "key").join(chances, "key")
    return blocks.groupBy("part").cogroup(own.groupBy("part")).applyInPandas(part_scores, "row bigint, score double")


def scored(batches: Iterator[pd.DataFrame], frequent, total: int, distinct: int) -> Iterator[pd.DataFrame]:
    """A row per text with what the tasks know, and a row for each of its words that must be looked up."""
    words, times = frequent.value
    for batch in batches:
        texts = encoded(batch["text"])
        for part in runs([len(t) for t in texts]):
            data, bounds = flat(texts[part], GAP)
            data = lower_ascii(data)
            size = len(bounds) - 1
            row, doc = (batch[c].iloc[part].reset_index(drop=True) for c in ("row", "doc_id"))
            hashes, text = word_hashes(data, bounds)
            hashes, at = np.unique(hashes, return_inverse=True)
            place = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
            found = words[place] == hashes if len(words) else np.zeros(len(hashes), dtype=bool)
            count = np.where(found, times[place], 0) if len(words) else np.zeros(len(hashes))
            logs = np.where(found, np.log10((count + 0.1) / (total + 0.1 * (distinct + 1))), 0)
            # a text's own row matches no word: its key is the hash of nothing that occurs
            yield pd.DataFrame({"row": row, "doc_id": doc, "word": -1 - row, "times": 0, "n_tokens": np.bincount(text, minlength=size),
                                "n_known": np.bincount(text, found[at], size).astype(np.int64),
                                "base": np.bincount(text, logs[at], size), "score": 0.0})
            pairs, repeated = np.unique(text[~found[at]] * len(hashes) + at[~found[at]], return_counts=True)
            yield pd.DataFrame({"row": row.to_numpy()[pairs // len(hashes)], "doc_id": pd.array([None] * len(pairs), dtype="Int64"),
                                "word": hashes[pairs % len(hashes)].view(np.int64), "times": repeated,
                                "n_tokens": 0, "n_known": 0, "base": 0.0, "score": 0.0})


def score(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the documents for which ``training`` is true and scores all. Tokens are the words between
    ASCII white space, A-Z in lower case, and the end of the text; ``n_known`` counts those that the
    training texts contain. Null and empty texts consist of their end.
    """
    spark = docs.sparkSession
    # the lowest bit of a row's number tells the training texts
    number = F.monotonically_increasing_id() * 2 + F.coalesce(training, F.lit(False)).cast("long")
    texts = keep(docs.select(number.alias("row"), "doc_id", "text"), "numbered-texts")
    counts = keep(texts.where(F.col("row") % 2 == 1).select("text").mapInPandas(counted, "key bigint, times bigint")
                  .groupBy("key").agg(F.sum("times").alias("times")), "corpus-counts")
    vocabulary = counts.select(F.col("key").alias("known"), F.col("times").alias("seen"))
    total, distinct = (value or 0 for value in vocabulary.agg(F.sum("seen"), F.count("*")).first())
    common = most_frequent(vocabulary.withColumnRenamed("seen", "times"), FREQUENT).toPandas()
    words = common["known"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    frequent = spark.sparkContext.broadcast((words[order], common["times"].to_numpy(np.int64)[order]))
    parts = (texts.mapInPandas(lambda it: scored(it, frequent, total, distinct), PARTS)
             .unionByName(byte_scores(texts), allowMissingColumns=True))
    seen = F.coalesce("seen", F.lit(0))
    joined = parts.join(vocabulary, parts["word"] == vocabulary["known"], "left")
    rare = F.col("times") * F.log10((seen + 0.1) / (total + 0.1 * (distinct + 1)))
    return (joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum(F.col("base") + rare).alias("base_score"), F.sum("score").alias("score"))
        .drop("row"))
