"""The corpus pipeline, and inputs that once took very long or changed columns.

All texts and pages are made up for the tests.
"""

import random
import time

import pytest

import corpus_pipeline
from gridrisk.llm import exact_dedup, html_text, license_scan, mixing, quality_rules

CLASHING = {"kept": "own", "keep_id": 7, "n_words": "many", "target": 1.5, "copies": 9, "text_sha256": "x", "host": "h"}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(40)]
    texts += texts[:5] + [texts[6] + " more", "too short", None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), *CLASHING.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept string, "
                                       "keep_id long, n_words string, target double, copies int, text_sha256 string, host string")


def test_stages_leave_the_columns_of_documents_alone(spark, docs):
    given = {r["doc_id"]: r for r in docs.collect()}
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, "")
        assert now.columns == docs.columns, name
        assert all(r == given[r["doc_id"]] for r in now.collect()), name
    ids = {r["doc_id"] for r in now.collect()}
    # Copies, the near copy and the texts without enough words are gone.
    assert ids and ids <= set(range(40))
    encoded = corpus_pipeline.STAGES[-1][1](spark, now, "")
    assert encoded.filter("decoded").count() == now.count()


def test_pipeline_runs_over_the_documents(spark, small):
    out = corpus_pipeline.run(spark, small)
    assert out.filter("n_tokens > 0 and decoded").count() == out.count() > 0


def test_single_operators_keep_clashing_columns(docs):
    given = {r["doc_id"]: r for r in docs.collect()}
    for left in (exact_dedup.drop_copies(docs), quality_rules.keep_good(docs), mixing.mixed(docs, size="n_chars")):
        rows = left.collect()
        assert rows and all(r.asDict().items() <= given[r["doc_id"]].asDict().items() for r in rows)


def test_many_notices_are_found_in_seconds(spark):
    line = "Released under the MIT License.\n"
    texts = spark.createDataFrame([(1, line), (2, line * 10_000)], "doc_id long, text string")
    license_scan.scan(texts.filter("doc_id = 1")).count()
    start = time.monotonic()
    found = license_scan.scan(texts).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in found} == {1: 1, 2: 10_000}
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("broken", ["<a ", "<a '", "<a \"", "<script ", "<a 'x\" ", "</p", "<!", "<!--"])
def test_unclosed_tags_take_seconds(broken):
    start = time.monotonic()
    page = "<p>The first of the two paragraphs is complete, and it has to stay in the text of the page.</p>"
    assert html_text.main_text(page + broken * (1_000_000 // len(broken))).startswith("The first of the two")
    assert time.monotonic() - start < 20


def test_whole_article_stays():
    linked = "This paragraph is one long link to another page, but it is still a sentence of the article."
    page = (f"<nav><a href=1>Home</a></nav><article><p>The article begins with a paragraph that nobody would leave out of it."
            f"</p><p><a href=2>{linked}</a></p><p>Its formula <math><mi>x</mi></math> is part of a sentence that is long enough to be told from a heading."
            "</p><ul><li><a href=3>Next</a></li></ul></article><div class=ads>Buy the things that you never needed, now.</div>")
    text = html_text.main_text(page)
    assert linked in text and "formula x is" in text
    assert not any(word in text for word in ("Home", "Next", "Buy"))
