"""Packing documents into training sequences: best fit with conflicts.

Documents are placed longest first. The open bins (sequences) are ordered by the room left
in them, and each carries two bitmaps: the sources and the duplicate clusters it holds. The search starts at the
tightest bin with enough room and goes on to its successors until one holds
neither the document's source nor its cluster; only if none does, a new bin is opened.

Documents are dealt into groups of about ``GROUP_DOCS`` by a hash of their id and each group is packed on
its own, so a task's memory has a bound, and copies of one text or documents of one source spread
evenly. Only ids, lengths, sources and clusters are shuffled, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_DOCS = 2048
PACKED = "doc_id bigint, part int, n_tokens bigint, bin_id bigint, position int"


def pack(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """Bin and position in it of each item; no bin holds two items of one source or one cluster.

    No item may be longer than ``capacity``. A source or cluster of None conflicts with nothing.
    """
    bits = [{value: 1 << i for i, value in enumerate(dict.fromkeys(v for v in values if v is not None))}
            for values in (sources, clusters)]
    room: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    filled: list[int] = []
    bins, positions = [0] * len(lengths), [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        source, cluster = bits[0].get(sources[item], 0), bits[1].get(clusters[item], 0)
        at = bisect_left(room, (lengths[item], -1))
        while at < len(room) and (held_sources[room[at][1]] & source or held_clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(filled)
            held_sources.append(0)
            held_clusters.append(0)
            filled.append(0)
        held_sources[chosen] |= source
        held_clusters[chosen] |= cluster
        bins[item], positions[item] = chosen, filled[chosen]
        filled[chosen] += 1
        insort(room, (left - lengths[item], chosen))
    return bins, positions


def pack_documents(docs: DataFrame, capacity: int, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Bins for documents given as doc_id, n_tokens, source and cluster.

    One row per part of a document: doc_id, part, n_tokens, bin_id, position. A document longer than
    ``capacity`` is cut into full parts, which have a bin of their own, and a rest, which is
    packed like a document. A document without tokens is one part of length 0. Repeated rows
    are packed as often as they occur; if their cluster is set, never together.
    """
    columns = docs.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
                          F.col("source").cast("string").alias("source"), F.col("cluster").cast("string").alias("cluster"))
    groups = columns.count() // group_docs + 1

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        full = (group["n_tokens"] - 1).clip(lower=0) // capacity
        rest = group["n_tokens"] - full * capacity
        none = lambda values: values.astype(object).where(values.notna(), None).tolist()
        bins, positions = pack(rest.tolist(), none(group["source"]), none(group["cluster"]), capacity)
        rows = pd.DataFrame({"doc_id": group["doc_id"], "part": full, "n_tokens": rest, "bin_id": bins, "position": positions})
        long = group[full > 0]
        own = long.loc[long.index.repeat(full[long.index])]
        parts = pd.DataFrame({"doc_id": own["doc_id"], "part": own.groupby(level=0).cumcount(), "n_tokens": capacity,
                              "bin_id": range(max(bins) + 1, max(bins) + 1 + len(own)), "position": 0})
        rows = pd.concat([rows, parts], ignore_index=True)
        rows["bin_id"] += int(group["group"].iloc[0]) << 32
        return rows

    dealt = columns.withColumn("group", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(packed, PACKED)
