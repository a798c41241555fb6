"""Byte-level BPE: texts to token ids and back, for vocabularies given as ranked byte strings.

Encoding. The merges are compiled into a finite-state transducer that reads a piece of text
byte by byte. A sequence of tokens is the encoding of its bytes exactly if each two
neighbours are the encoding of theirs, so the transducer only has to follow the
possible last tokens. A state holds every way in which the bytes read so far may still go on: the
token before the open one, the tokens not emitted yet, and the bytes of the open token. A
token is emitted as soon as all ways agree on it, which takes no more lookahead than the longest
token is long. States are made when a text first needs them and are kept for later texts.

Decoding. The bytes of the tokens go through an incremental UTF-8 decoder, which
holds back the start of a character until its last byte has come.
"""

from __future__ import annotations

import base64
import codecs
import functools
from array import array
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from edirecon.llm.remembered import Remembered
from edirecon.llm.textbytes import RUN_BYTES, runs

# How the vocabulary's texts are split before merging: contractions, then words, numbers and other signs with
# a blank before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bounds on what a Python worker keeps: pieces with their ids, and states of the transducer.
REMEMBERED_PIECES = 900_000
MAX_STATES = 300_000

DECODED_AT_ONCE = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ids of a vocabulary file: a base64 string and an id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def edges(ranks: dict[bytes, int], token: bytes) -> tuple[list, list]:
    """Parts at the left and at the right edge of a token while it is merged, smallest first.

    Each part comes with its rank and the rank of the merge that takes it up.
    """
    never = len(ranks) + 256
    parts = [token[i:i + 1] for i in range(len(token))]
    left, right = [parts[0]], [parts[-1]]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == never:
            return [], []
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if at == 0:
            left.append(parts[0])
        if at == len(parts) - 1:
            right.append(parts[-1])
    return tuple([(part, ranks[part], ranks[taken_up] if taken_up else never) for part, taken_up in zip(side, [*side[1:], b""])]
                 for side in (left, right))


class Transducer:
    """Deterministic transducer from bytes to token ids, built state by state on demand.

    A way is the id of the last complete token, the ids not emitted yet, and the node of the open token in the
    tree of all tokens' prefixes (0 if none is open).
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.max_states = max_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: dict[int, int] = {}  # node of the tree by parent * 256 + byte
        self.token_at: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
            self.token_at[node] = rank
        self.edges: dict[int, tuple[list, list]] = {}
        self._reset()

    def _reset(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.ways: list[tuple] = []
        self.owed: list[tuple[int, ...]] = []  # ids still to come if the text ends in the state
        self.moves: dict[int, int] = {}  # next state by state * 256 + byte
        self.emitted: dict[int, tuple[int, ...]] = {}
        self.neighbours: dict[int, bool] = {}
        self._state(((-1, (), 0),), ())

    def _state(self, ways: tuple, owed: tuple[int, ...]) -> int:
        number = self.numbers.setdefault(ways, len(self.ways))
        if number == len(self.ways):
            self.ways.append(ways)
            self.owed.append(owed)
        return number

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their bytes: no merge crosses the border between them."""
        for token in (left, right):
            if token not in self.edges:
                self.edges[token] = edges(self.ranks, self.tokens[token]) if token >= 0 else ([], [])
        heads = self.edges[right][0]
        for a, a_rank, a_end in self.edges[left][1]:
            for b, b_rank, b_end in heads:
                if a_rank < b_end and b_rank < a_end:
                    rank = self.ranks.get(a + b)
                    if rank is not None and rank < a_end and rank <= b_end:
                        return False
        return bool(heads)

    def _move(self, move: int) -> int:
        """Work out the state that a move leads to and the ids that it settles."""
        byte, ways, complete = move & 255, [], None
        for last, tokens, node in self.ways[move >> 8]:
            node = self.children.get(node << 8 | byte)
            if node is not None:
                ways.append((last, tokens, node))
                token = self.token_at.get(node)
                if complete is None and token is not None:
                    pair = (last + 1) << 32 | token
                    follows = self.neighbours.get(pair)
                    if follows is None:
                        follows = self.neighbours[pair] = self._may_follow(last, token)
                    if follows:
                        complete = (token, (*tokens, token), 0)
        ways.append(complete)
        owed = complete[1]
        if ways[0][1] or len(ways) == 1:
            settled = commonprefix([tokens for _, tokens, _ in ways])
            if settled:
                self.emitted[move] = settled
                ways = [(last, tokens[len(settled):], node) for last, tokens, node in ways]
                owed = owed[len(settled):]
        self.moves[move] = state = self._state(tuple(ways), owed)
        return state

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece of text."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        if len(self.ways) > self.max_states:
            self._reset()
        moves, emitted, state, ids = self.moves, self.emitted, 0, []
        for byte in piece:
            move = state << 8 | byte
            state = moves.get(move) or self._move(move)
            if move in emitted:
                ids.extend(emitted[move])
        return (*ids, *self.owed[state])


def slices(text: str, size: int = RUN_BYTES) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut before white space, where no piece goes on."""
    start = 0
    while len(text) - start > size:
        cut = regex.compile(r"\S(?=\s)").search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


class Encoder:
    """Token ids of whole texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall
        self.pieces = Remembered(lambda pieces: [array("i", transducer.encode(p.encode("utf-8", "replace"))).tobytes()
                                                 for p in pieces], REMEMBERED_PIECES)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join([ids for part in slices(text) for ids in self.pieces.results(self.split(part))]), np.int32)


@functools.lru_cache(maxsize=1)
def worker_encoder(path: str, pattern: str) -> Encoder:
    """The encoder of this Python worker, which later tasks of the worker use again."""
    return Encoder(read_ranks(path), pattern)


class TextStream:
    """Text of token ids that arrive bit by bit; an unfinished character waits for its remaining bytes."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids, end: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), end)


@functools.lru_cache(maxsize=1)
def worker_tokens(path: str) -> list[bytes]:
    """Bytes of each id; ids that the vocabulary leaves out are empty."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decoded_text(ids: np.ndarray, tokens: list[bytes]) -> str:
    stream = TextStream(tokens)
    parts = [stream.feed(ids[i:i + DECODED_AT_ONCE].tolist()) for i in range(0, len(ids), DECODED_AT_ONCE)]
    return "".join(parts) + stream.feed([], end=True)


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))


IDS, DECODED = T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())


def encode(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, carry: tuple[str, ...] = ("doc_id",),
           check: bool = False) -> DataFrame:
    """One row per document: the columns in ``carry`` and ``ids``, the token ids of its whole text.

    Each match of ``pattern`` is encoded by itself, and no string has a special meaning. A null or
    empty text has no ids. Repeated rows give repeated rows. With ``check`` the ids are decoded again at once, into
    the column ``decoded``.
    """
    columns = docs.select(*carry, docs["text"].alias("encoded_text"))
    added = [IDS, DECODED] if check else [IDS]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks_file, pattern)
        for batch in batches:
            texts = batch.column(len(carry))
            for part in runs(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                ids = [encoder.encode(text or "") for text in texts[part].to_pylist()]
                results = [id_lists(ids)]
                if check:
                    results.append(pa.array([decoded_text(i, worker_tokens(ranks_file)) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*(column[part] for column in batch.columns[:len(carry)]), *results],
                                                 names=[*carry, *(field.name for field in added)])

    return columns.mapInArrow(encoded, T.StructType([*columns.schema.fields[:-1], *added]))


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows of :func:`encode` with ``decoded``, the text of the ids, added.

    Bytes that are no UTF-8 come out as U+FFFD. No ids, or null, give an empty text.
    """
    at = encoded.columns.index("ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(ranks_file)
        for batch in batches:
            texts = [decoded_text(np.asarray(ids or [], np.int32), tokens) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema.fields, DECODED]))
