"""Corpus operations against plain brute-force versions on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from functools import cache
from types import SimpleNamespace

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from edirecon.llm import (decontamination, exact_dedup, html_text, language_model, packing, pii, repeated_strings, simhash,
                          token_counts, toxicity)

SCHEMA = "doc_id bigint, text string, source string, dropped_id int, digest int, row int"
WORDS = "river stone cloud ember field Harbor lantern meadow north quiet ridge signal timber valley winter été".split()


def made_up_texts() -> list[str | None]:
    """Random sentences with exact copies, near copies, shared passages, and odd texts."""
    rng = random.Random(7)
    sentence = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage = sentence(14)
    texts = [sentence(rng.randint(1, 120)) for _ in range(40)]
    texts += [texts[3], texts[3].upper(), texts[5] + " end", "x" + texts[5], texts[7][:300] + passage + texts[8][:90]]
    texts += [sentence(9) + " " + passage + " " + sentence(5) for _ in range(6)]
    return texts + [None, "", " \n\t", "a", "é" * 60, "é" * 60 + "b", passage * 40, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    # columns whose names the operations use inside must not disturb them
    rows = [(i * 3 + 1, text, f"s{i % 3}", 1, 2, 3) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_fingerprint(text: str) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", lower(text)) if w]
    n = min(4, len(words))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_simhash_groups(docs, texts):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, 4, 4).collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    groups = plain_components(prints, 4)
    assert got == {d: (f"{prints[d]:016x}", groups[d]) for d in texts}


@pytest.mark.parametrize("bits", [3, 4])
@pytest.mark.parametrize("crowded", [3, 1000])
def test_fingerprint_links_with_and_without_crowded_lists(spark, bits, crowded):
    rng = random.Random(bits)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(7)}
    nodes = dict(enumerate(sorted(prints)))
    signed = [(p - (1 << 64) if p >> 63 else p, n) for n, p in nodes.items()]
    links = simhash.links(spark.createDataFrame(signed, "fingerprint bigint, node bigint"), bits, crowded)
    found = {r.node: r.component for r in simhash.components(links).collect()}
    assert {n: found.get(n, n) for n in nodes} == plain_components(nodes, bits)


def test_repeated_strings(docs, texts):
    first = {}
    for doc, text in sorted(texts.items()):
        data = text.encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc)
    got = {r.doc_id: tuple(r)[1:] for r in repeated_strings.remove_repeats(docs).collect()}
    for doc, text in texts.items():
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc:
                gone[i:i + 50] = b"\x01" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert got[doc] == (len(data), sum(gone), len(re.findall(b"\x01+", gone)), hashlib.sha256(kept).hexdigest())


def test_zones_that_share_half_their_hash_stay_open():
    import numpy as np
    import pandas as pd

    def row(number, zone):
        block = SimpleNamespace(part=0, number=number)
        keys, zones = np.array([7 << 40], dtype=np.uint64), np.array([zone], dtype=np.uint64)
        return next(repeated_strings.sliced(block, keys, zones, np.array([number]), 1))

    columns = [field.split()[0] for field in repeated_strings.ENTRIES.split(", ")]
    zones = [(9 << 32) + 1, (9 << 32) + 2, (9 << 32) + 1]
    found = repeated_strings.answer(pd.DataFrame([row(i, zone) for i, zone in enumerate(zones)], columns=columns), 0)
    assert [a[0] for a in found["answers"]] == [repeated_strings.OPEN, repeated_strings.OPEN, repeated_strings.SETTLED]


def test_exact_duplicates_and_a_second_batch(spark, docs, texts):
    index = exact_dedup.DigestIndex.fresh(spark, buckets=4)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.deduplicate(docs, index).collect()}
    groups: dict[str, list[int]] = {}
    for doc, text in texts.items():
        groups.setdefault(lower(text), []).append(doc)
    for text, members in groups.items():
        for doc in members:
            assert got[doc] == (max(members), len(members), doc == max(members), hashlib.sha256(text.encode()).hexdigest())
    later = docs.select((F.col("doc_id") + 1000).alias("doc_id"), "text").union(spark.createDataFrame([(5000, "new text")], "a bigint, b string"))
    again = exact_dedup.DigestIndex(spark, index.path, buckets=4)
    assert [r.doc_id for r in exact_dedup.deduplicate(later, again).where("kept").collect()] == [5000]


def test_repeated_rows_leave_one(spark, docs):
    left = exact_dedup.without_copies(docs.union(docs), exact_dedup.DigestIndex.fresh(spark, buckets=2))
    assert left.columns == docs.columns
    assert left.count() == docs.select(exact_dedup.text_digest(docs["text"])).distinct().count()


def test_token_counts_equal_the_library_on_whole_texts(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["it's they'll don't...", "a<|endoftext|>b <|startoftext|>", "<|END", "x́y é. e.́ ≠", "a\x1cb\x85c d e",
           "été—fin.— «ß» 12,5 a1b2", "A" * 5000, "ÀÉÎ×÷ø!?", "İstanbul ΣΑΣ. 漢字かな🙂👍🏽", "foo,bar;baz(qux)'s 's"]
    texts = [t for t in made_up_texts() if t] + odd
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None)], "doc_id bigint, text string")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False))) for i, t in enumerate(texts)} | {900: (0, 0)}


def test_words_that_differ_in_case_are_encoded_once():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counter = token_counts.TokenCounter(path)
    assert len(set(counter.counts([b"Unlikelyword unlikelyword", b"UNLIKELYWORD unlikelyWord"]))) == 1
    assert len(counter.pieces.known) == 1
    texts = ["<|ENDOFTEXT|> Fin", "A<|EndOfText|>b <|endoftext|>", "It'S 'LL É È", "</W> a</w>b </w>"]
    assert counter.counts([t.encode() for t in texts]) == [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False)) for t in texts]


def test_benchmark_overlap(spark, docs, texts, monkeypatch):
    long = texts[max(texts, key=lambda d: len(texts[d]) if len(texts[d]) < 900 else 0)].split()
    items = [(11, " ".join(long[5:30])), (2, "Lantern, MEADOW! north"), (30, " ".join(long[2:13])), (4, None), (5, ""), (6, "été")]
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t or ""))
    windows: dict[tuple, set[int]] = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    expected = {}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if (ids := windows.get(tuple(own[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= ids
        names = ",".join(sorted(map(str, found)))
        expected[doc] = (len(own), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    assert any(e[4] for e in expected.values())
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for size in (decontamination.BLOCK_BYTES, 150):  # in one block and in several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        assert {r.doc_id: tuple(r)[1:] for r in decontamination.benchmark_overlap(docs, benchmark).collect()} == expected


def test_language_model(docs, texts):
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    got = {r.doc_id: r for r in language_model.score(docs, training).collect()}
    tokens = {d: [w for w in re.split("[\x20\x09-\x0d]+", lower(t)) if w] + [None] for d, t in texts.items()}
    seen = Counter(w for d, own in tokens.items() if zlib.crc32(str(d).encode()) % 10 for w in own)
    total, distinct = sum(seen.values()), len(seen)
    for doc, own in tokens.items():
        row = got[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))
        assert row.score < 0


def plain_byte_scores(training: list[str], texts: list[str]) -> list[float]:
    """Context-tree weighting over all contexts, by recursion."""
    def steps(text):
        data = b"\n" * 5 + lower(text).encode() + b"\n"
        for i in range(5, len(data)):
            for level in range(8):
                yield data[i - 5:i], (1 << level) + (data[i] >> 8 - level), data[i] >> 7 - level & 1

    seen, longer = {}, {}
    for context, node, bit in (step for text in training for step in steps(text)):
        for depth in range(6):
            at = (context[5 - depth:], node)
            seen.setdefault(at, [0, 0])[bit] += 1
            if depth:
                longer.setdefault((at[0][1:], node), set()).add(at)

    @cache
    def coded(at):
        zeros, ones = seen[at]
        alone = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if at not in longer:
            return alone, 1.0
        below = sum(coded(child)[0] for child in longer[at])
        both = max(alone, below) + math.log1p(math.exp(-abs(alone - below)))
        return both - math.log(2), math.exp(alone - both)

    @cache
    def one(context, node):
        path = [at for depth in range(6) if (at := (context[5 - depth:], node)) in seen]
        total, left = 0.0 if path else 0.5, 1.0
        for at in path:
            weight = 1.0 if at == path[-1] else coded(at)[1]
            total += left * weight * (seen[at][1] + 0.5) / (sum(seen[at]) + 1)
            left *= 1 - weight
        return total

    return [sum(math.log10(one(c, n) if bit else 1 - one(c, n)) for c, n, bit in steps(text)) for text in texts]


def test_byte_model_keeps_rare_contexts(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(1500)]
    texts = [" ".join(rng.sample(words, 300)) for _ in range(20)] + ["", "Zebra é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in language_model.score(docs, F.col("doc_id") < 15).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(plain_byte_scores(texts[:15], texts), rel=1e-6)


def test_byte_model_probabilities_add_up(spark):
    import numpy as np

    data, bounds = language_model.flat([b"abracadabra " * 20, b"banana"], language_model.GAP)
    codes, times = np.unique(language_model.byte_codes(data, bounds)[0], return_counts=True)
    seen = dict(zip(codes.tolist(), times.tolist()))
    contexts = {code >> 8 for code in seen} | {int.from_bytes(b"xxxra", "big")}
    strings = [(context << 8 | last, seen.get(context << 8 | last, 0)) for context in contexts for last in range(256)]
    got = {r.key: r.chance for r in language_model.probabilities(spark.createDataFrame(strings, "key bigint, times bigint")).collect()}
    for context in contexts:
        assert sum(10 ** got[context << 8 | last] for last in range(256)) == pytest.approx(1, abs=1e-4)
    assert got[int.from_bytes(b"abraca", "big")] > -0.2 and got[int.from_bytes(b"abracz", "big")] < -2


def plain_personal_data(text: str) -> list[tuple[int, int, int]]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    spans = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    spans += [(*m.span(), 2) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and pii.luhn(digits(m[0]))]
    spans += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(spans)


def test_personal_data_patterns():
    # made-up addresses and numbers
    rng = random.Random(3)
    pieces = ["a@b.example", "@", ".", "x.y@", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0187",
              "+", " ", "-", "é", "7", "0255", "\n", "a-b.c", "(", "."]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 9)))
        assert pii.pattern_spans(text) == plain_personal_data(text), text


def test_personal_data_rows(spark):
    # made up: the second number is only found by its shape
    text = "Ünal: +1 (212) 555-0187\nring (415) 555-0134 today"
    rows = pii.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "no data here")], "doc_id bigint, text string")).collect()
    assert rows[0].spans == "phone:6:23,phone:29:43" and rows[0].n_phone == 1
    assert rows[0].base_sha256 == hashlib.sha256(b"phone:6:23").hexdigest()
    assert [r.spans for r in rows[1:]] == ["", ""]


def test_page_text():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <nav><a href=/a>Home</a> <a href=/b>News</a></nav><div class="cookie-notice">We use cookies on this site.</div>
      <div id=content><h1>Caf&eacute; &amp; more</h1><p>First   paragraph with <b>bold
      words</b> and a <a href="x>y">link</a>, long enough to count.<p>Second one &lt;here&gt;, also with some length to it.<br>Next line.
      <aside>Read also</aside><ul><li>one item of text<li>two items of text</ul><form>Name <input></form></div>
      <div class="comments"><p>Nice article, I liked it very much indeed, thank you for writing this.</p></div><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page).split("\n") == [
        "Café & more", "First paragraph with bold words and a link, long enough to count.",
        "Second one <here>, also with some length to it. Next line.", "one item of text", "two items of text"]
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<script>x") == ""
    assert html_text.main_text("just text") == "just text"


def test_page_text_of_plain_div_elements():
    title, intro = "Title", "An introduction that says in one long sentence what the whole text is about."
    paragraphs = [f"Paragraph {i} of the text, with enough words in it to count as content of the page." for i in range(8)]
    page = (f'<body><div class="top"><a href=/a>Home</a> <a href=/b>News</a></div><div class="content"><h1>{title}</h1>'
            f'<div class="intro">{intro}</div><div class="text">{"".join(f"<p>{p}</p>" for p in paragraphs)}</div></div>'
            '<div class="links"><a href=/c>One more page of this site</a> <a href=/d>And another page of it</a></div></body>')
    assert html_text.main_text(page).split("\n") == [title, intro, *paragraphs]


def test_toxicity_on_held_out_texts(spark):
    # made-up insults; every third one has a sign inserted
    rng = random.Random(5)
    insults = ["blockhead", "numbskull", "nincompoop"]
    rows = []
    for i in range(600):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(30)]
        if i % 5 == 0:
            word = rng.choice(insults)
            words[rng.randrange(30)] = word[:5] + "-" + word[5:] if i % 3 == 0 else word
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(1000, None, 0)], "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    wrong = [i for i, _, toxic in rows[400:] if (scores[i] >= toxicity.THRESHOLD) != toxic]
    assert len(wrong) <= 10 and 0 <= scores[1000] < toxicity.THRESHOLD
    assert toxicity.acceptable(docs, model).columns == docs.columns


def test_packing(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 5, 90, 250, 1000, rng.randint(1, 99)]), "hot" if i % 3 else f"s{i % 7}", i % 40) for i in range(400)]
    rows.append((400, None, None, None))
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id int, n_tokens int, source string, cluster int"), 100, group_docs=150).collect()
    given = {r[0]: r for r in rows}
    total, bins = Counter(), {}
    for r in packed:
        total[r.doc_id] += r.n_tokens
        bins.setdefault(r.bin_id, []).append(r)
    assert total == Counter({d: r[1] or 0 for d, r in given.items()})
    for members in bins.values():
        assert sum(m.n_tokens for m in members) <= 100
        for column in (2, 3):
            values = [given[m.doc_id][column] for m in members if given[m.doc_id][column] is not None]
            assert len(values) == len(set(values))
        assert sorted(m.position for m in members) == list(range(len(members)))


def test_best_fit_takes_the_tightest_compatible_bin():
    # 70 and 60 open bins with 30 and 40 left; the tightest room for 30 holds the same source
    assert packing.pack([70, 60, 30], ["a", "b", "a"], [None, None, None], 100)[0] == [0, 1, 1]


def test_empty_tables(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert simhash.near_duplicates(nothing, 4, 4).count() == 0
    assert repeated_strings.remove_repeats(nothing).count() == 0
    assert exact_dedup.without_copies(nothing, exact_dedup.DigestIndex.fresh(spark, 2)).count() == 0
    assert decontamination.benchmark_overlap(nothing, benchmark).count() == 0
    assert language_model.score(nothing, F.lit(True)).count() == 0
    assert pii.find_personal_data(nothing).count() == 0
    assert toxicity.score(nothing, toxicity.train(nothing, labels)).count() == 0
    assert packing.pack_documents(nothing.selectExpr("doc_id", "1 n_tokens", "source", "1 cluster"), 10).count() == 0
    assert html_text.extract(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert 0.6 * docs.count() <= kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.run(spark, sf001).select("doc_id").distinct().count() == docs.count()
