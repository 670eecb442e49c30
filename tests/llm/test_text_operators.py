"""Text operators against brute-force versions on small rows made up for the tests."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridrisk.llm import (exact_dedup, html_text, license_scan, line_quality, mixing, near_dedup, piece_fst, quality_rules,
                          sharding, toxicity)
from gridrisk.llm.components import connected_components
from gridrisk.llm.text import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"  # ``size`` clashes with working names
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so") for b in ("", "ta", "ve", "xi", "é")]


def prose(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base = prose(rng, 200).split(" ")
    out = [(1, None, "a", "x"), (2, "", "a", "x"), (3, " \n\t ", None, None), (4, "one", "b", "x"), (4, "one", "b", "x"),
           (None, "one", "b", "x"), (5, "one  two\nthree", "b", "x"), (6, "one two three", "b", "x"), (7, "ONE two three", "b", "x"),
           (8, "same line\nsame line\nother", "c", "x"), (9, prose(rng, 20000), "c", "x"), (10, "\xa0 a\x85b", "c", "x")]
    out += [(20 + i, prose(rng, rng.randrange(1, 300)), rng.choice("abc"), "x") for i in range(60)]
    for i in range(60):  # copies with changed, cut and repeated parts
        copy = [w if rng.random() > i / 600 else rng.choice(VOCABULARY) for w in base]
        out.append((100 + i, " ".join(copy[rng.randrange(40):]), "a", "x"))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, empty):
    marked = exact_dedup.mark_copies(docs.withColumn("text_sha256", exact_dedup.text_digest(F.col("text")))).collect()
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    assert len(marked) == len(rows)
    assert sum(r.kept for r in marked) == len(groups)
    for r in marked:
        ids = groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")]
        assert (r.group_size, r.keep_id) == (len(ids), min((i for i in ids if i is not None), default=None))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.drop_copies(empty).count() == 0


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    top = {i: i for i in sets}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                top[y] = x
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)
    assert near_dedup.near_duplicates(empty).count() == 0
    assert near_dedup.keep_one(docs).count() == sum(r.kept for r in found)


def test_near_duplicates_do_not_depend_on_block_sizes(spark, monkeypatch):
    # One passage in all texts brings them together; every third text is a near copy of one before.
    shared = " ".join(f"s{k}" for k in range(40))
    texts = [f"{shared} " + " ".join(f"w{i - i % 3}x{k}" for k in range(60)) + f" end{i}" for i in range(45)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: i - i % 3 for i in range(45)}
    for block, shingles in [(near_dedup.BLOCK, near_dedup.BLOCK_SHINGLES), (4, near_dedup.BLOCK_SHINGLES), (500, 300)]:
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", shingles)
        assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == expected


def test_common_counts():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 60, n)) for n in (0, 5, 30, 50, 1)]
    counts = near_dedup.common_counts(sets[:3], sets[1:], width=7)
    assert counts.tolist() == [[len(np.intersect1d(a, b)) for b in sets[1:]] for a in sets[:3]]


def test_components_of_paths_and_cycles(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 52), (52, 51), (51, 50), (60, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, 51: 50, 52: 50}


def test_rule_counts(docs, rows, empty):
    found = quality_rules.judged(quality_rules.measured(docs)).collect()
    expected = collections.Counter()
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected[i, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated)] += 1
    assert collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in found) == expected
    assert all(not (r.kept and r.base_failed) for r in found)
    assert quality_rules.keep_good(empty).count() == 0


def test_host_rates_shrink_small_hosts(spark):
    hosts = [("big bad", 1000, 900), ("big good", 1000, 50), ("small", 1, 1), (None, 500, 30)]
    rates = {r.host: r.failure_rate for r in quality_rules.host_rates(spark.createDataFrame(hosts, "host string, n long, failed long")).collect()}
    assert rates["big bad"] > 0.85 and rates["big good"] < 0.1 and 0.4 < rates["small"] < 0.9


def test_mix_reaches_targets(spark, docs, empty):
    rng = random.Random(1)
    many = spark.createDataFrame([(i, rng.choice(["a", "b", "c", "d", None]), rng.randrange(0, 40)) for i in range(4000)],
                                 "doc_id long, source string, size long")
    rows = mixing.mix(many).collect()
    total = sum(r.size for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and r.target <= 3 * r.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    sized = docs.withColumn("__n", F.size(words(F.col("text"))).cast("long"))
    assert mixing.mixed(sized, size="__n").columns == docs.columns
    assert mixing.mixed(empty.withColumn("__n", F.lit(1).cast("long")), size="__n").count() == 0


def test_mixed_documents_come_straight_from_their_table(spark, tmp_path):
    # Repeated and missing ids, so that some ends of queues lie between rows of one id.
    spark.range(3000).select(
        F.when(F.col("id") % 10 > 0, F.col("id") % 40).alias("doc_id"), F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"),
        F.concat(F.lit("text "), F.col("id")).alias("text"), (F.col("id") % 4).alias("n")).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    found = mixing.mixed(docs, size="n")
    assert set(docs.inputFiles()) <= set(found.inputFiles())
    planned = mixing.mix(docs.withColumnRenamed("n", "size")).filter("copies > 0")
    counts = planned.groupBy("source", "doc_id", "size").agg(F.sum("copies").alias("rows"))
    sizes = docs.select("text", "n").distinct()
    taken = found.join(sizes, "text").groupBy("source", "doc_id", "n").count()
    assert sorted(map(str, taken.toPandas().to_numpy().tolist())) == sorted(map(str, counts.toPandas().to_numpy().tolist()))
    assert found.groupBy("text").count().filter("count > 3").count() == 0


def test_targets_are_capped_and_refilled(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 5:2:1 of 1000 would be 625, 250, 125; "a" stops at 30 and the rest is shared 2:1, "b" at 300.
    assert found == pytest.approx({"a": 30, "b": 300, "c": 670})


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(2)
    table = spark.createDataFrame([(i % 700 if i % 3 else 5, rng.randrange(8, 500), "x") for i in range(3000)], "doc_id long, size long, shard_note string")
    found = sharding.balanced_shards(table, 7, order=("doc_id", "size")).collect()
    assert len(found) == 3000
    ranges = []
    for s in range(7):
        part = [r for r in found if r.shard == s]
        assert sorted(r.slot for r in part) == list(range(len(part)))
        assert abs(sum(r["size"] for r in part) - sum(r["size"] for r in found) / 7) <= 500
        ranges.append((min(r.doc_id for r in part), max(r.doc_id for r in part)))
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert sharding.balanced_shards(table.limit(0), 7).count() == 0


def test_license_lines(spark):
    texts = [(1, "intro words here\nreleased under the  MIT license\nend"), (2, "Licensed under CC BY-NC 4.0"),
             (3, "the license of the building was released"), (4, None), (5, ""), (6, "Licensed under the Apache License, Version 2.0.")]
    found = license_scan.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license) for r in found} == {(1, 1, "MIT"), (2, 0, "CC-BY-NC-4.0"), (6, 0, "Apache-2.0")}


def test_licenses_beyond_single_lines(spark):
    # The copyright lines are made up for the test.
    full = dict(license_scan.TEXTS)
    mit = re.sub("(.{60}\\S*) ", r"\1\n", full["MIT"].replace("<year> <copyright holders>", "2020 Jane Doe"))
    texts = [("wrapped", "intro\nThis project is licensed under the\nterms of the MIT license.\nend"),
             ("inline", "(c) 2020 Jane Doe. Licensed under CC BY 4.0"), ("mit", f"intro\n{mit}\nimport os"),
             ("twice", "Released under the MIT License.\n" * 2), *((k, full[k]) for k in ("BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0"))]
    found = license_scan.scan(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    # The names in the copyright line differ from the template, so the most similar stretch begins after them.
    grant = 1 + next(i for i, line in enumerate(mit.split("\n")) if line.startswith("Permission"))
    assert sorted((r.doc_id, r.line, r.license) for r in found if r.doc_id not in full) == [
        ("inline", 0, "CC-BY-4.0"), ("mit", grant, "MIT"), ("twice", 0, "MIT"), ("twice", 1, "MIT"), ("wrapped", 1, "MIT")]
    assert sorted((r.doc_id, r.license) for r in found if r.doc_id in full) == [(k, k) for k in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0")]
    assert next(r.notice for r in found if r.doc_id == "wrapped") == "This project is licensed under the\nterms of the MIT license."


def test_main_text(spark):
    article = "The cat sat on the mat and it was of use to them for the rest of that day. " * 3
    page = (f'<html><head><title>T</title><script>var t="</p><p>no";</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy it.</div>'
            f"<article><h1>Cats &amp; mats</h1><p>{article}<br>more<b>bold</b><p>Short.</p></article><!-- x --><div id='comments'><p>{article}</p></div>"
            "<footer>&copy; us</footer></body></html>")
    want = " ".join(f"Cats & mats {article} morebold Short.".split())
    assert html_text.main_text(page) == want
    plain = f"<div>Heading</div><div>{article}</div><ul><li><a href=a>one link</a></li></ul>"
    assert html_text.main_text(plain) == " ".join(f"Heading {article}".split())
    table = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (3, "<p", "old")], "page_id long, html string, text string")
    found = html_text.extracted(table).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in found][:3] == [(1, want, len(want)), (2, "", 0), (3, "", 0)]


def test_main_text_in_marked_wrappers():
    text = " ".join("The cat sat on the mat and it was of use to them for the rest of that day. ".split() * 4)
    side = f"<div class='sidebar'>{text[:150]}</div>"
    talk = f"<div id='comments'><p>{text} {text}</p></div>"
    for page in (
        f"<body><form id=aspnetForm><div><article><p>{text}</article></div>{side}</form>",
        f"<body><form id=aspnetForm><nav>Home</nav><div><p>{text}</p></div>{side}</form>",
        f"<html><head><meta charset=utf-8><title>T</title><body><p>{text}</p>{side}",
        f"<head><title>T</title><p>{text}</p>{side}",
        f"<div class='has-sidebar'><main><p>{text}</p></main>{side}</div>",
        f"<div class='content-sidebar-wrap'><div><p>{text}</p></div>{side}</div>{talk}",
        f"<article class='post comments-open'><p>{text}</p></article>{talk}",
        f"<div class='promo-page'><div class='text-widget'><p>{text}</p></div>{side}</div>{talk}",
        f"<ul><li class='menu-item'>Home<li class='menu-item'>News</ul><p class=notice>Read this.<p>{text}</p>{side}",
        f"<article>{text}</article><div class='related-posts'><article>{text[:150]}</article></div>",
        f"<main><div><p>{text}</p></div>{talk}</main>",
    ):
        assert html_text.main_text(page) == text, page


def test_main_text_by_words_of_many_languages():
    for text in (
        "Redistributions must reproduce this copyright notice, these conditions and the following disclaimer.",
        "Several large rivers cross the northern plains, where farmers grow wheat, barley and sugar beets.",
        "Кошка сидела на коврике весь день, потому что там было тепло и никто не мешал ей спать до вечера.",
        "A macska egész nap a szőnyegen ült, mert ott meleg volt, és senki sem zavarta estig az alvásban.",
        "那只猫整天坐在垫子上，因为那里很暖和，没有人打扰它睡觉，一直到晚上才离开。",
    ):
        page = f"<nav><a href=/>Home</a></nav><div><h1>Title</h1><p>{text}</p><p>{text}</p></div><ul><li><a href=/a>More</a></ul>"
        assert html_text.main_text(page) == f"Title {text} {text}"


def test_toxicity_finds_held_out_texts(spark, empty):
    # "zurk" and "blarg" stand for insults; they are invented for the test.
    rng = random.Random(4)

    def text(toxic):
        plain = [f"{w}{rng.randrange(40)}" for w in prose(rng, 160).split(" ")]
        return " ".join([*plain[:80], rng.choice(["zurk", "Blarg,"]), *plain[80:]] if toxic else plain)

    rows = [(i, text(i % 5 == 0)) for i in range(1000)]
    docs = spark.createDataFrame([*rows, (2001, None), (2002, "")], "doc_id long, text string")
    confirmed = docs.filter("doc_id < 500 and doc_id % 5 = 0").select("doc_id")
    scores = {r.doc_id: r.score for r in toxicity.scored(docs, confirmed, 0.2).collect()}
    held = range(500, 1000)
    assert sum((scores[i] >= 0.5) == (i % 5 == 0) for i in held) >= 495
    assert scores[2001] == scores[2002] < 0.3
    assert toxicity.scored(docs.limit(0), confirmed.limit(0), 0.2).count() == 0


def test_line_marginals_match_all_labellings():
    rng = np.random.default_rng(1)
    scores, links, at = rng.normal(size=6), rng.normal(size=(2, 2)), np.array([0, 4, 5, 6])
    p, pairs = line_quality.marginals(scores, at, links)
    weight, good, joint = 0.0, np.zeros(4), np.zeros((2, 2))
    for code in range(16):
        y = [code >> k & 1 for k in range(4)]
        w = np.exp(sum(scores[k] * y[k] for k in range(4)) + sum(links[y[k], y[k + 1]] for k in range(3)))
        weight += w
        good += w * np.array(y)
        for k in range(3):
            joint[y[k], y[k + 1]] += w
    assert p[:4] == pytest.approx(good / weight)
    assert pairs == pytest.approx(joint / weight)
    assert p[4:] == pytest.approx(1 / (1 + np.exp(-scores[4:])))


def test_quality_scores_of_held_out_texts(spark):
    rng = random.Random(5)
    good = [(i, "\n".join(prose(rng, 12).capitalize() + "." for _ in range(rng.randrange(1, 9))), 1) for i in range(0, 300, 2)]
    bad = [(i, "\n".join(prose(rng, 12).replace(" ", "$$ ") for _ in range(rng.randrange(1, 9))), 0) for i in range(1, 300, 2)]
    docs = spark.createDataFrame([*good, *bad, (900, None, None), (901, "", None)], "doc_id long, text string, good int")
    scores = {r.doc_id: r.score for r in line_quality.scored(docs.drop("good"), docs.filter("doc_id < 200").select("doc_id", "good")).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300))
    assert 0 <= scores[900] == scores[901] <= 1


def test_pieces_match_the_tokenizer_and_round_trip(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, pieces = sentencepiece.SentencePieceProcessor(model_file=file), piece_fst.compiled(file)
    rng = random.Random(6)
    parts = ["the ", "ing", " ", "  ", "\n", "é", "世", "🙂", "====", "(", "tion", "0", "\x00", "A", "    ", "▁"]
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        ids = pieces.encode(text)
        assert ids.tolist() == model.encode(text)
        assert pieces.decode(ids) == text.replace("▁", " ")
    table = spark.createDataFrame([(1, "a b\nc", 7), (2, None, 7), (3, "", 7), (4, "▁", 7)], "doc_id long, text string, n_tokens int")
    found = piece_fst.encoded(table, pieces).collect()
    assert [(r.doc_id, r.n_tokens == len(r.token_ids), r.decoded) for r in found] == [(1, True, True), (2, True, True), (3, True, True), (4, True, False)]


def test_unigram_path_is_the_best_of_all_splits():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.9, "▁a": -4.2, "ba": -4.0, "aba": -6.5}
    ids = {p: i for i, p in enumerate(scores)}
    pieces = piece_fst.Pieces(ids, scores, [], 99, merges=False)

    def splits(text):
        return [[text[:n], *rest] for n in range(1, len(text) + 1) if text[:n] in ids for rest in splits(text[n:])] or ([[]] if not text else [])

    for text in ("▁abab", "▁aab", "▁babaab"):
        best = max(splits(text), key=lambda s: sum(scores[p] for p in s))
        found = [pieces.names[i] for i in pieces.shortest_path(text)]
        assert sum(scores[p] for p in found) == pytest.approx(sum(scores[p] for p in best))


def test_word_hashes_follow_words():
    from gridrisk.llm import hashing
    texts = ["The cat", "the CAT\n", "", " x", "y"]
    hashed = [h for _, data, offsets in hashing.chunks(pa.array(texts))
              for h in [hashing.word_hashes(data, offsets, hashing.byte_codes(hashing.SPACE_BYTES))]][0]
    assert hashed[1].tolist() == [0, 2, 4, 4, 5, 6]
    assert hashed[0][:2].tolist() == hashed[0][2:4].tolist() and len(set(hashed[0].tolist())) == 4
