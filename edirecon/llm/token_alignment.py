"""Alignment of two tokenizers over the same texts, and how firmly their tokens belong together.

Both tokenizers cut a text into tokens that cover the same bytes. Where a token of each ends
at the same byte, the text has a shared cut, and the tokens between two such cuts form a group. The cuts are
found by divide and conquer: take the shared cut nearest to the middle (found by bisection in
the other tokenizer's ends), then treat both halves alike; a stretch without one is a group.

Two tokens are linked where their bytes overlap. For each pair of ids the documents that hold it linked are
counted over the whole corpus. Documents are handled in blocks: only a block's distinct
pairs are shuffled, and its documents get back the corpus counts of these pairs.
"""

from __future__ import annotations

import functools
import hashlib
import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon.llm.remembered import Remembered
from edirecon.llm.tables import keep
from edirecon.llm.textbytes import runs

# Texts of about so many bytes form a block, and so many units are remembered by a Python worker.
BLOCK_BYTES = 8 << 20
REMEMBERED_UNITS = 800_000

# A pair of ids as one number: first id * PAIR_BASE + second id.
PAIR_BASE = 1 << 24

# A stretch of text that both tokenizers handle by itself. It ends after a letter before any other character, after
# another character before a letter (but not after a blank or an apostrophe), or before a single blank.
UNIT = regex.compile(r"(?s) ?\p{L}++|.+?(?:(?<=\p{L})(?=\P{L})|(?<=[^\s'\p{L}])(?=\p{L})|(?<=\S)(?= \S)|\Z)")

# Entries of a sentence-piece vocabulary that go across such a place.
CROSSING = regex.compile(r"\p{L}\P{L}|[^\p{L}▁]\p{L}|[^▁]▁")

BLOCKS = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
          "links array<int>, pairs array<bigint>, pair_docs array<bigint>")
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def shared_cut(a: list[int], b: list[int], a0: int, a1: int, b0: int, b1: int) -> tuple[int, int] | None:
    """Numbers of the tokens after the shared end nearest to the middle, leaving out the last end of the stretch."""
    middle, last = (a0 + a1 - 1) // 2, b1 - 1
    for step in range(a1 - a0):
        for i in (middle - step, middle + step):
            if a0 <= i < a1 - 1:
                j = bisect_left(b, a[i], b0, last)
                if j < last and b[j] == a[i]:
                    return i + 1, j + 1
    return None


def groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Groups between shared cuts of two token sequences, given as the byte offsets at which tokens end.

    Both must end at the same byte. Yields first and last (exclusive) token of each side.
    """
    waiting = [(0, len(a), 0, len(b))] if a else []
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        cut = shared_cut(a, b, a0, a1, b0, b1) if a1 - a0 > 1 and b1 - b0 > 1 else None
        if cut is None:
            yield a0, a1, b0, b1
        else:
            waiting += [(cut[0], a1, cut[1], b1), (a0, cut[0], b0, cut[1])]


def links(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """Tokens whose bytes overlap: whichever ends first gives way to its successor, and both do at a shared cut."""
    i = j = 0
    while i < len(a):
        yield i, j
        if a[i] == b[j]:
            i, j = i + 1, j + 1
        elif a[i] < b[j]:
            i += 1
        else:
            j += 1


# Stands for a unit whose bytes a tokenizer changes.
CHANGED = ()


class Aligner:
    """Tokens, groups and links of units of text under a byte-level and a sentence-piece vocabulary."""

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.first = Tokenizer.from_file(byte_level_file)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_file=piece_file)
        # the printable characters that stand for the bytes in the entries of the byte-level vocabulary
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        assert set(byte_of) == set(ByteLevel.alphabet())
        self.first_bytes = {i: bytes(map(byte_of.get, entry)) if set(entry) <= byte_of.keys() else entry.encode()
                            for entry, i in self.first.get_vocab().items()}
        pieces = list(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        special = self.second.is_control, self.second.is_unknown, self.second.is_byte
        if any(CROSSING.search(piece) for i, piece in enumerate(pieces) if not any(kind(i) for kind in special)):
            raise ValueError(f"entries that join letters and other characters: {piece_file}")
        self.second_bytes = [bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(pieces)]
        self.units = Remembered(self.align, REMEMBERED_UNITS)

    def align(self, units: list[str]) -> Iterator[tuple]:
        """Per unit: numbers of tokens and groups, the groups as text and the linked pairs; CHANGED if the bytes differ."""
        for part in runs([len(u) for u in units], 1 << 16):
            firsts = self.first.encode_batch_fast(units[part], add_special_tokens=False)
            # a character that makes a token of its own keeps the blank away that the tokenizer puts in front
            seconds = self.second.encode([("." if u[0].isalpha() else "a") + u for u in units[part]], num_threads=1)
            for unit, first, second in zip(units[part], firsts, seconds):
                yield self.aligned(unit.encode(), first.ids, second[1:])

    def aligned(self, data: bytes, first: list[int], second: list[int]) -> tuple:
        a_parts = [self.first_bytes[i] for i in first]
        b_parts = [self.second_bytes[i] for i in second]
        if b"".join(a_parts) != data or b"".join(b_parts) != data:
            return CHANGED
        a, b = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
        a_texts, b_texts = list(map(str, first)), list(map(str, second))
        texts = [f"{','.join(a_texts[a0:a1])}|{','.join(b_texts[b0:b1])}" for a0, a1, b0, b1 in groups(a, b)]
        pairs = array("q", [first[i] * PAIR_BASE + second[j] for i, j in links(a, b)])
        return len(first), len(second), len(texts), ";".join(texts), pairs.tobytes()

    def document(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """The same of a whole text with a blank in front; nothing if the text is empty or the bytes differ."""
        units = self.units.results(UNIT.findall(" " + text)) if text else []
        columns = list(zip(*units))
        if not columns:  # no unit, or one that is CHANGED and so has no columns
            return 0, 0, 0, "", np.zeros(0, np.int64)
        n_a, n_b, n_groups, texts, pairs = columns
        return (sum(n_a), sum(n_b), sum(n_groups), hashlib.sha256(";".join(texts).encode()).hexdigest(),
                np.frombuffer(b"".join(pairs), np.int64))


@functools.lru_cache(maxsize=1)
def worker_aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The aligner of this Python worker, which later tasks of the worker use again."""
    return Aligner(byte_level_file, piece_file)


def block_rows(block: int, ids: list, documents: list[tuple]) -> pa.RecordBatch:
    """A row per document, with its links as positions in the block's list of pairs, and a row that holds that list."""
    lengths = [len(d[4]) for d in documents]
    pairs, links = np.unique(np.concatenate([d[4] for d in documents]), return_inverse=True)
    in_document = np.unique(np.repeat(np.arange(len(documents)), lengths) * max(len(pairs), 1) + links)
    pair_docs = np.bincount(in_document % max(len(pairs), 1), minlength=len(pairs))
    offsets = np.cumsum([0, *lengths], dtype=np.int32)
    own = lambda column: [*(d[column] for d in documents), None]
    return pa.RecordBatch.from_arrays([
        pa.array([block] * (len(ids) + 1), pa.int64()), pa.array([*ids, None], pa.int64()),
        *(pa.array(own(i), pa.int64()) for i in range(3)), pa.array([*lengths, None], pa.int64()), pa.array(own(3), pa.string()),
        pa.ListArray.from_arrays(pa.array([*offsets, offsets[-1]], pa.int32()), pa.array(links.astype(np.int32))),
        *(pa.array([None] * len(ids) + [values], pa.list_(pa.int64())) for values in (pairs, pair_docs)),
    ], names=[field.split()[0] for field in BLOCKS.split(", ")])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Groups and links of the two tokenizers' tokens in every document.

    The first tokenizer gets a blank and the text, the second the text, as it adds the blank
    itself. One row per document: doc_id, n_a and n_b (tokens), n_groups, n_links, groups_sha256 (hash of the groups'
    ids as text), n_best (links whose pair is the most frequent one of its first id) and
    count_sum (documents that hold the pair linked, summed over links). A text that is null or
    empty, or that a tokenizer changes, has no tokens: zeros and an empty string. Repeated rows count as documents of their own.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(byte_level_file, piece_file)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.columns
            for part in runs(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), BLOCK_BYTES):
                yield block_rows(block, ids[part].to_pylist(), [aligner.document(text) for text in texts[part].to_pylist()])
                block += 1

    blocks = keep(docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(aligned, BLOCKS), "token-links")
    listed = blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "pair"))
    listed = listed.select("block", "at", F.col("pair.pairs").alias("pair"), F.col("pair.pair_docs").alias("docs"))
    first_id = F.shiftright("pair", PAIR_BASE.bit_length() - 1).alias("first_id")
    counts = keep(listed.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("first_id", first_id), "pair-counts")
    most = counts.groupBy("first_id").agg(F.max("docs").alias("most"))
    counts = counts.join(most, "first_id").select("pair", F.struct("docs", (F.col("docs") == F.col("most")).alias("best")).alias("count"))
    found = (listed.drop("docs").join(counts, "pair").groupBy(F.col("block").alias("counted_block"))
             .agg(F.sort_array(F.collect_list(F.struct("at", "count.docs", "count.best"))).alias("counts"))
             .select("counted_block", F.col("counts.docs").alias("docs"), F.col("counts.best").cast("array<int>").alias("best")))

    def summed(rows: pa.Table, counts: pa.Table) -> pa.Table:
        links = rows["links"].combine_chunks()
        owner = np.repeat(np.arange(len(rows)), links.value_lengths().to_numpy())
        at = links.flatten().to_numpy()
        sums = [np.zeros(len(rows), np.int64) for _ in range(2)]
        if len(at):
            for total, column in zip(sums, ("best", "docs")):
                np.add.at(total, owner, counts[column].combine_chunks().flatten().to_numpy()[at].astype(np.int64))
        columns = {name: rows[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        return pa.table({**columns, "n_best": sums[0], "count_sum": sums[1], "groups_sha256": rows["groups_sha256"]})

    documents = blocks.where("pairs is null").drop("pairs", "pair_docs")
    return documents.groupBy("block").cogroup(found.groupBy("counted_block")).applyInArrow(summed, ALIGNED)
