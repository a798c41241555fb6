"""Page texts whatever their wrappers are called, and personal data that depends on the text alone."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from edirecon.llm import html_text, pii, toxicity
from edirecon.llm.html_text import main_text

ARTICLE = "<h1>The river</h1>" + "".join(f"<p>Paragraph {i} says in plain words how the river runs to the sea.</p>" for i in range(6))
TEXT = "\n".join(["The river", *(f"Paragraph {i} says in plain words how the river runs to the sea." for i in range(6))])


@pytest.mark.parametrize("page", [
    '<div class="layout with-sidebar"><article>%s</article><aside>Most read</aside></div>',
    '<main id="search-results">%s</main>',
    "<form><div>%s</div></form>",
    '<article class="post has-comments">%s</article><div class="teaser"><p>Another block.</p></div>',
    '<div class="sharing-enabled"><div>%s</div></div><div class="comments"><p>I like it.</p></div>',
    '<header><a href="/">Home</a></header><div>%s</div><div class="site-footer"><p>All rights reserved.</p></div>',
])
def test_an_article_is_kept_whatever_its_wrappers_are_called(page):
    assert main_text(f"<html><body>{page % ARTICLE}</body></html>") == TEXT


@pytest.mark.parametrize("page", ["<div>" * 100_000 + "x", "<b>" * 50_000 + "x" + "</i>" * 50_000, "<p>a</i>" * 50_000, "<ul><li>a" * 50_000])
def test_deep_nesting_takes_no_more_than_seconds(page):
    start = time.monotonic()
    assert main_text(page)
    assert time.monotonic() - start < 20


def test_repeated_pages_and_a_long_one(spark):
    rows = [(1, "u", f"<body>{ARTICLE}</body>"), (1, "u", f"<body>{ARTICLE}</body>"), (None, None, f"<body>{'<p>A line.</p>' * 100_000}</body>")]
    got = html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted(row.n_chars for row in got) == [len(TEXT), len(TEXT), 100_000 * 7 + 99_999]


def made_up_lines(count: int) -> list[str]:
    """Lines with invented names, numbers and addresses."""
    rng = random.Random(3)
    words = ["call", "Ann", "at", "0171", "555", "0134", "555-0134", "(0)30", "a.b", "at", "mail", "x@y", "card", "4111", "1111", "."]
    return [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(count)]


def test_marked_spans_do_not_depend_on_neighbouring_texts():
    model, texts = pii.trained(), [line.encode() for line in made_up_lines(400)]
    together = pii.field_spans(texts, model)
    assert together
    for i, text in enumerate(texts):
        assert pii.field_spans([text], model).get(0) == together.get(i)


def test_decoding_finds_the_best_labels_of_each_sequence():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 6, 40)
    firsts = np.cumsum(lengths) - lengths
    scores, steps = rng.normal(size=(lengths.sum(), 3)), rng.normal(size=(3, 3))
    labels = pii.viterbi(scores.copy(), firsts, lengths, steps)
    for first, length in zip(firsts, lengths):
        value = lambda path: sum(scores[first + t, s] for t, s in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:]))
        paths = [tuple(int(i) for i in np.unravel_index(n, (3,) * length)) for n in range(3 ** length)]
        assert tuple(labels[first:first + length]) == max(paths, key=value)


def test_altered_insults_that_training_never_saw_are_found(spark):
    """Sentences made up for the test; training has the insults in their plain form only."""
    rng = random.Random(8)
    words = "the river runs quietly past old houses and green fields while people walk along its banks today".split()
    insults = ["idiot", "moron", "loser"]
    plain = lambda: rng.choices(words, k=rng.randint(5, 25))
    rows = [(i, " ".join(plain() if i % 2 else [*plain(), rng.choice(insults), *plain()]), 1 - i % 2) for i in range(400)]
    altered = ["i.d.i.o.t", "id-iot", "m*o*r*o*n", "lo-ser", "l o s e r", "mor.on!", "IDIOT", "idi_ot"]
    new = [(1000 + i, " ".join([*plain(), word, *plain()]), 1) for i, word in enumerate(altered)]
    new += [(2000 + i, " ".join([*plain(), word, *plain()]), 0) for i, word in enumerate(["well-known", "e.g.", "a b c d", "old.houses"])]
    docs = spark.createDataFrame(rows + new, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id < 1000").select("doc_id", "toxic"))
    scores = {row.doc_id: row.score for row in toxicity.score(docs, model).collect()}
    assert {i: scores[i] >= toxicity.THRESHOLD for i, _, _ in new} == {i: bool(toxic) for i, _, toxic in new}
