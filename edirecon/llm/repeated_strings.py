"""Removing strings that repeat across documents, by bucket-pointer refinement of suffixes.

A byte is removed if it lies in a ``LENGTH``-byte string that also starts in a document with a
smaller id. Sorting all suffixes that far would move many times the text, so the suffixes are
bucketed and refined in steps, and most of them leave early:

1. Suffixes get an initial bucket by their first ``GRAM`` bytes. Of the buckets inside each
   string only the smallest identifier is looked at; consecutive strings with the same one form a zone,
   stored once under that bucket, with a hash of all its bytes.
2. A bucket with one document is final. In the others, equal zones settle all their strings at once.
3. Only strings of the zones left over are refined one by one, on the pair of bucket identifiers at
   offsets 0 and ``GRAM``, which together name all their bytes.

The texts are stored once in compressed blocks. What is shuffled are packed arrays of
identifiers, one row per block and slice of the identifier range; within a block equal entries are merged
first, so a passage in a third of all documents arrives once per block. The answers return to the blocks
as one byte per entry.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon.llm.tables import keep
from edirecon.llm.textbytes import PrefixHash, encoded, flat, mix, runs
from edirecon.plans.warehouse import scratch_root

LENGTH = 50
GRAM = LENGTH // 2
# One slice of the identifier range for so many bytes of text: what one task sorts at a time.
SLICE_BYTES = 8 << 20
# Text in a block: about a hundred times as much memory is needed to work on it.
BLOCK_BYTES = 1 << 19
NO_ID = np.iinfo(np.int64).max

BLOCKS = "part int, block int, ids binary, sizes binary, n_bytes bigint, texts binary"
ENTRIES = "slice int, part int, block int, ids binary, low bigint, keys binary, zones binary"
ANSWERS = "part int, block int, step int, slice int, answers binary"
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"

SETTLED, OPEN = 1, 2


def stored_blocks(docs: DataFrame) -> DataFrame:
    """The texts in compressed blocks, bucketed by the task that wrote them.

    Later steps join by that number and need not shuffle the texts.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = encoded(batch["text"])
            ids = batch["doc_id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64)
            for run in runs([len(t) for t in texts], BLOCK_BYTES):
                sizes = np.array([len(t) for t in texts[run]], dtype=np.int64)
                yield pd.DataFrame({"part": [part], "block": number, "ids": ids[run].tobytes(), "sizes": sizes.tobytes(),
                                    "n_bytes": sizes.sum(), "texts": zstandard.compress(b"".join(texts[run]), 6)})
                number += 1

    spark = docs.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex[:12]}"
    packed = docs.select("doc_id", "text").mapInPandas(pack, BLOCKS)
    (packed.write.format("parquet").option("path", f"{scratch_root(spark)}/{name}").option("compression", "none")
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "part").saveAsTable(name))
    return spark.table(name)


class Block:
    """Zones and merged entries of one block of texts."""

    def __init__(self, row):
        self.part, self.number = row.part, row.block
        self.ids = np.frombuffer(row.ids, dtype=np.int64)
        sizes = np.frombuffer(row.sizes, dtype=np.int64)
        raw = zstandard.decompress(row.texts) if row.n_bytes else b""
        ends = np.cumsum(sizes)
        self.texts = [raw[end - size:end] for end, size in zip(ends.tolist(), sizes.tolist())]
        self.data, self.bounds = flat(self.texts)
        self._zones()

    def _zones(self) -> None:
        n = len(self.data)
        strings = np.concatenate([np.arange(a, b - LENGTH) for a, b in zip(self.bounds, self.bounds[1:])])
        if not len(strings):
            self.first = self.last = self.owner = self.entry = strings.astype(np.int64)
            self.keys = self.zones = strings.astype(np.uint64)
            self.least = strings.astype(np.int64)
            return
        sums = PrefixHash(self.data)
        self.grams = mix((sums.sums[GRAM:] - sums.sums[:-GRAM]) * sums.inverse[:n - GRAM + 1])
        bits = np.uint64(max(22, n.bit_length()))
        best = (self.grams >> bits << bits) | np.arange(len(self.grams), dtype=np.uint64)
        width, whole = 1, LENGTH - GRAM + 1
        while width * 2 <= whole:
            best, width = np.minimum(best[:-width], best[width:]), width * 2
        if whole > width:
            best = np.minimum(best[:width - whole], best[whole - width:])
        at = (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[strings]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(strings) != 1)]))
        self.first, self.last = strings[new], strings[np.append(new[1:], len(strings)) - 1]
        self.owner = self.ids[np.searchsorted(self.bounds, self.first, "right") - 1]
        self.keys, self.zones, self.least, self.entry = merged(
            self.grams[at[new]], sums.spans(self.first, self.last + LENGTH), self.owner)

    def open_strings(self, answers: np.ndarray) -> tuple[np.ndarray, ...]:
        """Strings to refine one by one: start, id and entry number of each; key and smallest id of the entries."""
        zone = np.flatnonzero((answers[self.entry] == OPEN) & (self.owner == self.least[self.entry]))
        count = self.last[zone] - self.first[zone] + 1
        starts = np.repeat(self.first[zone] - np.cumsum(count) + count, count) + np.arange(count.sum())
        if not len(starts):
            return starts, starts, starts, np.zeros(0, np.uint64), starts
        keys = mix(self.grams[starts] * np.uint64(0x9E3779B97F4A7C15) + self.grams[starts + GRAM])
        owner = np.repeat(self.owner[zone], count)
        keys, _, least, entry = merged(keys, np.zeros(len(keys), np.uint64), owner)
        return starts, owner, entry, keys, least


def merged(keys: np.ndarray, zones: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (key, zone) in order with the smallest id of each, and where each row went."""
    order = np.lexsort((ids, zones, keys))
    keys, zones, ids = keys[order], zones[order], ids[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (zones[1:] != zones[:-1])])
    entry = np.empty(len(keys), dtype=np.int64)
    entry[order] = np.cumsum(new) - 1
    return keys[new], zones[new], ids[new], entry


def sliced(block: Block, keys: np.ndarray, zones: np.ndarray | None, ids: np.ndarray, slices: int) -> Iterator[tuple]:
    """Rows of ENTRIES: the sorted entries cut by ranges of the key."""
    bits = slices.bit_length() - 1
    numbers = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), dtype=np.int64)
    cuts = np.append(np.flatnonzero(np.diff(numbers, prepend=-1)), len(keys))
    for a, b in zip(cuts, cuts[1:]):
        low = int(ids[a:b].min())
        offsets = ids[a:b] - low
        own = offsets.astype(np.uint32) if offsets.max() < 1 << 32 else offsets
        # 32 bits tell the buckets of a slice: two that fall together are only refined further. Equal zones are
        # settled for good, so zones keep all 64 bits.
        own_keys = (keys[a:b] << np.uint64(bits) >> np.uint64(32)).astype(np.uint32) if zones is not None else keys[a:b]
        own_zones = zones[a:b].tobytes() if zones is not None else b""
        yield int(numbers[a]), block.part, block.number, own.tobytes(), low, own_keys.tobytes(), own_zones


def answer(group: pd.DataFrame, step: int) -> pd.DataFrame:
    """For each entry of a slice: settled (its bytes start in a document with a smaller id), open or neither."""
    parts = []
    for row in group.itertuples():
        keys = np.frombuffer(row.keys, dtype=np.uint64 if step else np.uint32)
        zones = np.frombuffer(row.zones, dtype=np.uint64) if not step else np.zeros(len(keys), np.uint8)
        ids = np.frombuffer(row.ids, dtype=np.uint32 if len(row.ids) == 4 * len(keys) else np.int64).astype(np.int64) + row.low
        parts.append((keys, zones, ids))
    cuts = np.cumsum([0, *(len(p[0]) for p in parts)])
    keys, zones, ids = (np.concatenate(x) for x in zip(*parts))
    del parts
    order = np.lexsort((ids, zones, keys))
    keys = keys[order]
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    del keys
    zones = zones[order]
    new_zone = new_key | np.concatenate([[True], zones[1:] != zones[:-1]])
    del zones
    ids = ids[order]
    key_at, zone_at = np.flatnonzero(new_key), np.flatnonzero(new_zone)
    settled = np.repeat(ids[zone_at], np.diff(zone_at, append=len(ids))) < ids
    found = settled.astype(np.uint8) * SETTLED
    if not step:
        several = ((np.minimum.reduceat(ids, key_at) < np.maximum.reduceat(ids, key_at))
                   & (np.add.reduceat(new_zone, key_at, dtype=np.int64) > 1))
        found[~settled & np.repeat(several, np.diff(key_at, append=len(ids)))] = OPEN
    answers = np.empty_like(found)
    answers[order] = found
    return pd.DataFrame({"part": group["part"], "block": group["block"], "step": step, "slice": group["slice"],
                         "answers": [answers[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})


def joined(blocks: DataFrame, answers: DataFrame, work: Callable[[Block, dict], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to every block and its answers by step; a part is as large as one input split."""
    columns = [field.split()[0] for field in schema.split(", ")]

    def run(texts: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        by_block = dict(list(own.sort_values("slice").groupby("block")))
        rows = []
        for row in texts.itertuples():
            found = by_block.get(row.block)
            steps = {} if found is None else {
                step: np.frombuffer(b"".join(part["answers"]), dtype=np.uint8) for step, part in found.groupby("step")}
            rows.extend(work(Block(row), steps))
        return pd.DataFrame(rows, columns=columns)

    return blocks.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(run, schema)


def remaining(block: Block, answers: dict[int, np.ndarray]) -> Iterator[tuple]:
    """Result rows of a block's documents."""
    edges = np.zeros(len(block.data) + 1, dtype=np.int32)
    if 0 in answers:
        covered = (answers[0][block.entry] == SETTLED) | (block.owner > block.least[block.entry])
        np.add.at(edges, block.first[covered], 1)
        np.add.at(edges, block.last[covered] + LENGTH, -1)
        starts, owner, entry, _, least = block.open_strings(answers[0])
        if len(starts):
            covered = (answers[1][entry] == SETTLED) | (owner > least[entry])
            np.add.at(edges, starts[covered], 1)
            np.add.at(edges, starts[covered] + LENGTH, -1)
    removed = np.cumsum(edges[:-1]) > 0
    for doc, text, a in zip(block.ids.tolist(), block.texts, block.bounds.tolist()):
        own = removed[a:a + len(text)]
        count = int(own.sum())
        kept = block.data[a:a + len(text)][~own].tobytes() if count else text
        spans = int(np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1)) if count else 0
        yield None if doc == NO_ID else doc, len(text), count, spans, hashlib.sha256(kept).hexdigest()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Texts count as UTF-8 bytes (null: empty) and strings never cross documents; all are judged on the
    input. ``n_spans`` counts the maximal removed runs. Rows with the same doc_id take nothing from
    each other; a row without one ranks behind all others.
    """
    blocks = stored_blocks(docs)
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    slices = 1 << (size // SLICE_BYTES).bit_length()

    def zone_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block(row)
                yield pd.DataFrame(sliced(block, block.keys, block.zones, block.least, slices), columns=columns)

    def string_entries(block: Block, answers: dict[int, np.ndarray]) -> Iterator[tuple]:
        if 0 in answers:
            *_, keys, least = block.open_strings(answers[0])
            yield from sliced(block, keys, None, least, slices)

    columns = [field.split()[0] for field in ENTRIES.split(", ")]
    zones = keep(blocks.mapInPandas(zone_entries, ENTRIES).groupBy("slice")
                 .applyInPandas(lambda group: answer(group, 0), ANSWERS), "zone-answers")
    strings = keep(joined(blocks, zones, string_entries, ENTRIES).groupBy("slice")
                   .applyInPandas(lambda group: answer(group, 1), ANSWERS), "string-answers")
    return joined(blocks, zones.union(strings), remaining, RESULT)
