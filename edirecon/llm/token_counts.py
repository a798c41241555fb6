"""Token counts of whole texts under a given tokenizer file; the ids never leave the tasks.

For tokenizers that split words from symbols and drop white space. A text is cut at
ASCII white space and between a word and the ASCII symbol that follows it (but not at
an apostrophe); there a piece gets the same tokens alone as inside its text. A piece that
occurs often is encoded once per Python worker and then only looked up, whatever its case if the
tokenizer ignores it. New pieces go to the library in batches of about equal bytes.
"""

from __future__ import annotations

import functools
import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from edirecon.llm.remembered import Remembered
from edirecon.llm.textbytes import encoded, runs

# So many pieces are remembered: about 150 MB a worker.
REMEMBERED = 1_000_000
BATCH_BYTES = 1 << 18

LATIN_WORD = rb"(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
# A word of Latin letters before an ASCII symbol, or else everything up to the next white space.
PIECE = re.compile(LATIN_WORD + rb"(?:(?=[!-&(-/:-@\[-`{-~])|\S*+)|\S++")
is_word = re.compile(LATIN_WORD).fullmatch

# A word that stands between pieces when many are encoded as one text; it is a token of its own.
BETWEEN = "☮"


def open_tokenizer(tokenizer_file: str):
    """The tokenizer as the library reads it, without truncation and padding."""
    if not tokenizer_file.endswith(".json"):
        raise ValueError(f"no white-space-free tokenizer: {tokenizer_file}")
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def piece_counter(tokenizer) -> Callable[[list[bytes]], list[int]]:
    """Function from pieces of text without white space to their numbers of tokens.

    Where the vocabulary marks the last token of each word, words of Latin letters are encoded as one text and told
    apart by these tokens. Other pieces need a token between them.
    """
    encode = lambda text: np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int64)
    mark = encode(BETWEEN)
    if len(mark) != 1:
        raise ValueError(f"no token of its own for {BETWEEN}")
    vocabulary = tokenizer.get_vocab()
    last_in_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if suffix:
        last_in_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def marked_counts(pieces: list[bytes]) -> list[int]:
        if not pieces:
            return []
        ends = np.flatnonzero(encode(f" {BETWEEN} ".encode().join([*pieces, b""]).decode()) == mark[0])
        if len(ends) != len(pieces):  # a piece holds the mark itself
            return [len(encode(piece.decode("utf-8"))) for piece in pieces]
        return (np.diff(ends, prepend=-1) - 1).tolist()

    def counts(pieces: list[bytes]) -> list[int]:
        words = [piece for piece in pieces if is_word(piece)]
        ends = np.flatnonzero(last_in_word[encode(b" ".join(words).decode())])
        if len(ends) != len(words):  # this tokenizer doesn't end each word with a token of its own
            return marked_counts(pieces)
        of_words = iter(np.diff(ends, prepend=-1).tolist())
        of_others = iter(marked_counts([piece for piece in pieces if not is_word(piece)]))
        return [next(of_words if is_word(piece) else of_others) for piece in pieces]

    return counts


def case_folder(tokenizer) -> Callable[[bytes], bytes]:
    """Function that lower-cases A-Z in a text if that leaves its tokens as they are, so that more pieces recur."""
    normalizer = tokenizer.normalizer
    if normalizer is None or normalizer.normalize_str(string.ascii_uppercase) != string.ascii_lowercase:
        return lambda text: text
    # the library finds these strings before it lower-cases a text
    added = [token.content.lower().encode() for token in tokenizer.get_added_tokens_decoder().values()]

    def folded(text: bytes) -> bytes:
        lower = text.lower()
        return text if any(token in lower for token in added) else lower

    return folded


class TokenCounter:
    """Counts tokens of whole texts and remembers the counts of short pieces."""

    def __init__(self, tokenizer_file: str):
        tokenizer = open_tokenizer(tokenizer_file)
        count_pieces = piece_counter(tokenizer)
        self.folded = case_folder(tokenizer)
        self.pieces = Remembered(lambda pieces: [count for part in runs([len(p) for p in pieces], BATCH_BYTES)
                                                 for count in count_pieces(pieces[part])], REMEMBERED)

    def counts(self, texts: list[bytes]) -> list[int]:
        result: list[int] = []
        for part in runs([len(t) for t in texts]):
            split = [PIECE.findall(self.folded(t)) for t in texts[part]]
            counts = iter(self.pieces.results(list(chain.from_iterable(split))))
            result.extend(sum(islice(counts, len(pieces))) for pieces in split)
        return result


@functools.lru_cache(maxsize=1)
def worker_counter(tokenizer_file: str) -> TokenCounter:
    """The counter of this Python worker, which later tasks of the worker use again."""
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns in ``carry``, n_bytes (UTF-8) and n_tokens.

    A null text counts as empty.
    """
    columns = docs.select(*carry, docs["text"].alias("counted_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(tokenizer_file)
        for batch in batches:
            texts = encoded(batch.column(len(carry)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(carry)], pa.array(list(map(len, texts)), pa.int64()),
                 pa.array(counter.counts(texts), pa.int64())], names=[*carry, "n_bytes", "n_tokens"])

    schema = T.StructType([*columns.schema.fields[:-1], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return columns.mapInArrow(count, schema)
