"""Personal data in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find e-mail addresses, IPv4 addresses, payment card numbers (checked by their Luhn
digit) and international phone numbers. The random field labels every word from its shape (digits, letters,
signs) and those of its neighbours, so that it also finds personal data written in other
ways, such as phone numbers without a country code. It is trained on the small labelled table below and decoded
with the Viterbi algorithm for all lines of a batch at once. Its spans are added where no pattern's span
lies; they never change or replace one.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from edirecon.llm.textbytes import encoded, flat, runs, word_spans, word_table

KINDS = ("email", "ip", "card", "phone")

# Lines made up to train the random field; [kind:...] marks personal data, everything else is none.
LABELLED = """
write to [email:anna.berg@example.org] or call
please mail [email:j_smith99@mail.example.com], thanks
contact: [email:sales@example.net]
send it to [email:m.rossi (at) example.it] today
his address is [email:peter@localhost] on that machine
the server [ip:192.168.10.254] is down
logged in from [ip:10.0.0.7] at noon
ping [ip:172.16.254.3] and [ip:203.0.113.77] again
paid with [card:4111 1111 1111 1111] yesterday
card number [card:5500-0000-0000-0004] is valid
charge [card:378282246310005] for the order
use [card:6011111111111117] please
call me at [phone:+1 (212) 555-0187] after six
phone [phone:+44 20 7946 0958] or come by
my number is [phone:(415) 555-0134] for now
ring [phone:030-555-0199] in the morning
tel. [phone:0171 555 0123] is busy
fax [phone:555-013-4477] to the office
mobile [phone:+49 (0)151 5550 1234] works
the cat sat on the mat and looked at the door
in 2019 there were 45 cases and 1200 visits
it costs 19.99 or 25,00 with tax
version 3.2.1 was released on 2020-05-14
see section 4.3 and page 128 of the book
token = "9f86d081884c7d659a2feaa0c55ad015" is secret
key: "a3f5c9d2e8b14f6790cd12ab34ef56789a0bc1de" end
sha1 da39a3ee5e6b4b0d3255bfef95601890afd80709 of the file
order 12345678 was shipped with 3 parts
the year 1984 and the number 42 are known
a total of 1,234,567 people live there
at 10:45 the train leaves from platform 7
licensed under the license, version 2.0.
DAS IST EIN TEXT!! MIT VIELEN!! ZEICHEN!!
word*** and### other%%% things$$$ here&&&
one | two | three | four, | five.
el niño comió en la montaña con José
où est la bibliothèque, s'il vous plaît
serial 20230000000000000000000451 on the label
9999 8888 were the two lots
score 3-2 after 90 minutes
""".strip().split("\n")

EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"\[(\w+):([^\]]*)\]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of what the fixed patterns find, in order."""
    found = []
    end = 0
    at = text.find("@")
    while at >= 0:
        # the name is the run of its characters before the sign, but not beyond the previous match
        start = at
        while start > end and EMAIL_NAME.match(text[start - 1]):
            start -= 1
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            found.append((start, end, 0))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            found.append((m.start(), m.end(), 1))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), 2))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found)


WHITE = word_table(b"\t\n\v\f\r ")
CLASSES = [word_table(b"0123456789"), word_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)])),
           word_table(b"."), word_table(b"@"), word_table(b"-()+:/")]
FIRST = np.zeros(256, dtype=np.int64)
FIRST[[*range(48, 58)]], FIRST[43], FIRST[40], FIRST[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1, 2, 3, 4
FIRST[[34, 39]] = 5
# Number of digits (or bytes) to its bucket.
BUCKET = np.searchsorted([1, 2, 3, 4, 5, 7, 9, 12, 14, 17, 20], np.arange(64), "right")
LABELS = 1 + len(KINDS)
LONGEST_LINE = 256
N_FEATURES = 11
VALUES = 64


def shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Feature values of each word, one column per feature; only words of the same line are neighbours."""
    counts = []
    for table in CLASSES:
        sums = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(table[data], out=sums[1:])
        counts.append(np.minimum(sums[ends] - sums[starts], 63))
    digits, letters, dots, ats, signs = counts
    length = np.minimum(ends - starts, 63)
    kind = FIRST[data[starts]]
    shape = BUCKET[digits] * 4 + np.minimum(letters, 1) * 2 + np.minimum(signs, 1)
    own = [BUCKET[digits], np.minimum(dots, 3) * 8 + np.minimum(ats, 1) * 4 + np.minimum(letters, 1) * 2 + (digits > 0),
           kind * 8 + np.minimum(signs, 3) * 2 + (letters > 0), BUCKET[length], shape]
    around = []
    for values in (shape, kind * 4 + np.minimum(ats, 1) * 2 + (digits > 0)):
        for step in (-1, 1, 2):
            moved = np.where(np.roll(lines, -step) == lines, np.roll(values, -step), VALUES - 1)
            moved[:max(0, -step)] = VALUES - 1
            moved[max(0, len(moved) - max(0, step)):] = VALUES - 1
            around.append(moved)
    return np.stack([*own, *around], axis=1) if len(starts) else np.zeros((0, N_FEATURES), dtype=np.int64)


def emissions(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sum(weights[i][features[:, i]] for i in range(N_FEATURES))


def viterbi(scores: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Best labels of many sequences at once; sequence i is rows firsts[i] to firsts[i] + lengths[i]."""
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    labels = np.zeros(len(scores), dtype=np.int8)
    if not len(lengths):
        return labels
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths[0]))]
    best, back = scores[firsts].copy(), []
    for t in range(1, len(active)):
        n = active[t]
        paths = best[:n, :, None] + steps
        back.append(paths.argmax(axis=1).astype(np.int8))
        best[:n] = paths.max(axis=1) + scores[firsts[:n] + t]
    last = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        labels[firsts[:n] + t] = last[:n]
        if t:
            last[:n] = back[t - 1][np.arange(n), last[:n]]
    return labels


def labelled_lines() -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of the words of each labelled line."""
    result = []
    for line in LABELLED:
        plain, spans, end = "", [], 0
        for m in MARKED.finditer(line):
            plain += line[end:m.start()]
            spans.append((len(plain.encode()), len((plain + m[2]).encode()), 1 + KINDS.index(m[1])))
            plain += m[2]
            end = m.end()
        data = np.frombuffer((plain + line[end:]).encode(), dtype=np.uint8)
        starts, ends = word_spans(data, WHITE)
        labels = np.zeros(len(starts), dtype=np.int64)
        for a, b, label in spans:
            labels[(starts < b) & (ends > a)] = label
        result.append((shapes(data, starts, ends, np.zeros(len(starts))), labels))
    return result


@functools.lru_cache(maxsize=1)
def trained(rounds: int = 300, rate: float = 0.3, decay: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transition scores with the greatest penalised likelihood of the labelled lines."""
    lines = labelled_lines()
    weights, steps = np.zeros((N_FEATURES, VALUES, LABELS)), np.zeros((LABELS, LABELS))
    squares = [np.full_like(weights, 1e-2), np.full_like(steps, 1e-2)]
    add = np.logaddexp.reduce
    for _ in range(rounds):
        slope, step_slope = -decay * weights * len(lines), -decay * steps * len(lines)
        for features, labels in lines:
            scores = emissions(features, weights)
            forward, backward = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(scores)):
                forward[t] += add(forward[t - 1][:, None] + steps, axis=0)
            for t in range(len(scores) - 2, -1, -1):
                backward[t] = add(steps + scores[t + 1] + backward[t + 1], axis=1)
            total = add(forward[-1])
            error = np.eye(LABELS)[labels] - np.exp(forward + backward - total)
            for i in range(N_FEATURES):
                np.add.at(slope[i], features[:, i], error)
            pairs = forward[:-1, :, None] + steps + (scores + backward)[1:, None, :]
            step_slope -= np.exp(pairs - total).sum(axis=0)
            np.add.at(step_slope, (labels[:-1], labels[1:]), 1)
        for value, change, square in ((weights, slope, squares[0]), (steps, step_slope, squares[1])):
            square += change ** 2
            value += rate * change / np.sqrt(square)
    return weights.astype(np.float32), steps.astype(np.float32)


def field_spans(texts: list[bytes], model: tuple[np.ndarray, np.ndarray]) -> dict[int, list[tuple[int, int, int]]]:
    """Per text number the (start byte, end byte, kind number) of what the random field marks."""
    data, bounds = flat(texts)
    starts, ends = word_spans(data, WHITE)
    if not len(starts):
        return {}
    breaks = np.cumsum(np.concatenate([[0], data == 10]))[starts]
    scores = emissions(shapes(data, starts, ends, breaks), model[0])
    first = np.flatnonzero(np.concatenate([[True], np.diff(breaks) > 0]))
    length = np.diff(np.append(first, len(starts)))
    pieces = (length - 1) // LONGEST_LINE + 1
    begin = np.repeat(first, pieces) + LONGEST_LINE * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    line_end = np.repeat(first + length, pieces)
    labels = viterbi(scores, begin, np.minimum(line_end - begin, LONGEST_LINE), model[1])
    marked = np.flatnonzero(labels)
    found: dict[int, list[tuple[int, int, int]]] = {}
    if len(marked):
        new = np.concatenate([[True], (np.diff(marked) > 1) | (np.diff(labels[marked]) != 0) | (np.diff(breaks[marked]) > 0)])
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(marked)) - 1
        text = np.searchsorted(bounds, starts[marked[heads]], "right") - 1
        for i, a, b in zip(text.tolist(), marked[heads], marked[tails]):
            found.setdefault(i, []).append((int(starts[a] - bounds[i]), int(ends[b] - bounds[i]), int(labels[a]) - 1))
    return found


def added_spans(text: str, raw: bytes, marked: list[tuple[int, int, int]], base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the random field in code points, without signs at their ends, where no pattern's span lies."""
    result = []
    for a, b, kind in marked:
        start = len(raw[:a].decode("utf-8"))
        words = raw[a:b].decode("utf-8")
        inner = words.strip("\"'.,;:!?*#%$&<>[]{}|= ")
        start += words.find(inner)
        end = start + len(inner)
        # without an @ sign or at least seven digits it identifies nobody, and a card has a right check digit
        digits = re.sub("[^0-9]", "", inner)
        enough = luhn(digits) and len(digits) >= 12 if kind == 2 else "@" in inner or len(digits) >= 7
        if inner and enough and not any(start < e and s < end for s, e, _ in base):
            result.append((start, end, kind))
    return result


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2], s[1])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with the pattern spans counted by kind and hashed, and all spans listed.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans. A span is written
    kind:start:end in code points, end exclusive, ordered by start, then kind. A null text counts as empty; repeated rows give repeated rows. The spans of a
    text depend on nothing but the text.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = trained()
        for batch in batches:
            texts = encoded(batch["text"])
            rows = []
            for part in runs([len(t) for t in texts]):
                marked = field_spans(texts[part], model)
                for i, raw in enumerate(texts[part]):
                    text = raw.decode("utf-8")
                    base = pattern_spans(text)
                    more = added_spans(text, raw, marked[i], base) if i in marked else []
                    kinds = [kind for *_, kind in base]
                    rows.append([*(kinds.count(k) for k in range(len(KINDS))),
                                 hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + more)])
            result = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            result.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield result

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")
