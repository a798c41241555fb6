"""SimHash near-duplicates: groups of documents whose 64-bit fingerprints nearly agree.

Candidates come from the pigeonring principle. The fingerprint's bits form a ring
of ``max_bits + 2`` segments. If two fingerprints differ in at most ``max_bits`` bits,
there is a segment from which every chain of consecutive segments differs in no more
than its share of the bits: chain length * max_bits / segments. The first segment of
the chain therefore agrees, and so does at least one of the segments up to half-way
round the ring. Each fingerprint is listed under these pairs of segments; rows that share
a pair are compared chain by chain, and what survives the last chain (the whole ring)
is within the distance.

Equal fingerprints are one row before any comparison. Within a list, links are
reduced to a spanning forest, so a dense group never leaves as all its pairs. A list
with more than ``CROWDED`` fingerprints is not compared pair by pair: its rows are linked
through the values that lie half-way between them, which takes linear work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edirecon.llm.components import components
from edirecon.llm.tables import keep
from edirecon.llm.textbytes import encoded, mix

BITS = 64
CROWDED = 20_000
FINGERPRINTS = "doc_id bigint, fingerprint bigint"


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's word shingles: a bit is set where it is set in over half the hashes.

    No words: 0. Fewer words than a shingle: the hash of all of them.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts = (ends - lengths)[:len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, ends[width - 1:].tolist())], dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each document."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in encoded(batch["text"])], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": values.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(compute, FINGERPRINTS)


def segment_masks(segments: int) -> np.ndarray:
    """Bit masks of consecutive, almost equally long segments."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    return np.array([((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])], dtype=np.uint64)


def within(differing: np.ndarray, start: int, max_bits: int, masks: np.ndarray) -> np.ndarray:
    """Positions of the XORed pairs that keep to the budget of every chain from segment ``start``."""
    segments = len(masks)
    left = np.arange(len(differing))
    total = np.zeros(len(differing), dtype=np.int64)
    for length in range(1, segments + 1):
        total = total + np.bitwise_count(differing[left] & masks[(start + length - 1) % segments])
        fits = total * segments <= length * max_bits
        left, total = left[fits], total[fits]
    return left


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one edge per node that connect the same nodes as the edges (a, b)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, label[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def _listed(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Each fingerprint under every pair of segments that can open a chain."""
    masks = segment_masks(max_bits + 2)
    segments = len(masks)
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
        for start in range(segments):
            for step in range(1, segments // 2 + 1):
                agreed = masks[start] | masks[(start + step) % segments]
                key = mix(mix(prints & agreed) ^ np.uint64(start * segments + step))
                yield pd.DataFrame({"list": key.view(np.int64), "start": start, "agreed": agreed.view(np.int64),
                                    "fingerprint": batch["fingerprint"], "node": batch["node"]})


def _compared(batches: Iterator[pd.DataFrame], max_bits: int, crowded: int) -> Iterator[pd.DataFrame]:
    """Links within each list of a partition sorted by list; rows of crowded lists leave as they are."""
    masks = segment_masks(max_bits + 2)
    rest, crowd = None, None
    for batch in batches:
        table = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(table):
            continue
        lists, sizes = np.unique(table["list"], return_counts=True)
        last = lists[-1]
        many = table["list"].isin(lists[(sizes > crowded) | (lists == crowd)]).to_numpy()
        yield table[many].assign(other=pd.array([None] * int(many.sum()), dtype="Int64"))
        if table["list"].iloc[-1] == last and many[-1]:
            crowd = last
        waits = (table["list"] == last).to_numpy() & ~many
        rest = table[waits]
        yield _links(table[~waits & ~many], max_bits, masks)
    if rest is not None and len(rest):
        yield _links(rest, max_bits, masks)


def _links(table: pd.DataFrame, max_bits: int, masks: np.ndarray) -> pd.DataFrame:
    keys, starts, nodes = (table[c].to_numpy() for c in ("list", "start", "node"))
    prints = table["fingerprint"].to_numpy(np.int64).view(np.uint64)
    pairs = [(nodes[:0], nodes[:0])]
    left = np.arange(len(keys))
    step = 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        differing = prints[left] ^ prints[left + step]
        for start in np.unique(starts[left]):
            own = np.flatnonzero(starts[left] == start)
            near = left[own[within(differing[own], int(start), max_bits, masks)]]
            pairs.append((nodes[near], nodes[near + step]))
        step += 1
    a, b = forest(*(np.concatenate(side) for side in zip(*pairs)))
    return pd.DataFrame({"list": 0, "start": 0, "agreed": 0, "fingerprint": 0, "node": a,
                         "other": pd.array(b, dtype="Int64")})


def _middles(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """All 64-bit values within half of ``max_bits`` (rounded up) of each fingerprint, in the bits not agreed on."""
    flips = [np.zeros(1, np.uint64)]
    single = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    for _ in range((max_bits + 1) // 2):
        flips.append(np.unique(flips[-1][:, None] | single[None, :]))
    flips = np.unique(np.concatenate(flips))
    changed = np.bitwise_count(flips)
    for batch in batches:
        for row in batch.itertuples():
            free = (flips & np.array(row.agreed).astype(np.int64).view(np.uint64)) == 0
            middle = np.array(row.fingerprint).astype(np.int64).view(np.uint64) ^ flips[free]
            yield pd.DataFrame({"list": row.list, "middle": middle.view(np.int64), "node": row.node,
                                "near": changed[free] <= max_bits // 2})


def crowded_links(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links of crowded lists without comparing pairs.

    Two fingerprints are linked exactly if some value lies half-way between them. Listed under these
    values, a group has a bounded size, and all its rows link to the smallest near one.
    """
    middles = rows.mapInPandas(lambda it: _middles(it, max_bits), "list bigint, middle bigint, node bigint, near boolean")
    least = F.min(F.when(F.col("near"), F.col("node"))).over(Window.partitionBy("list", "middle"))
    return middles.select("node", least.alias("other")).where("node != other").distinct()


def links(nodes: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Edges that connect the nodes (fingerprint, node) as all links of at most ``max_bits`` bits do."""
    listing = "list bigint, start int, agreed bigint, fingerprint bigint, node bigint"
    listed = nodes.mapInPandas(lambda it: _listed(it, max_bits), listing)
    result = keep(listed.repartition("list").sortWithinPartitions("list").mapInPandas(
        lambda it: _compared(it, max_bits, crowded), listing + ", other bigint"), "fingerprint-links")
    edges = result.where("other is not null").select("node", "other")
    crowds = result.where("other is null").drop("other")
    return edges if crowds.isEmpty() else edges.union(crowded_links(crowds, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked where their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Null and empty texts have fingerprint 0 and are linked like any other. Rows that repeat a
    doc_id stay; rows without one join the group of their fingerprint.
    """
    prints = keep(fingerprints(docs, shingle_words), "fingerprints")
    nodes = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = components(links(nodes.where("node is not null"), max_bits))
    groups = keep(nodes.join(groups, "node", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id")), "near-groups")
    return prints.join(groups, prints["fingerprint"] == groups["print"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
