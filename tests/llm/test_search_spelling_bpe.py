"""Ranked search, spelling variants and word tokens against plain versions on made-up rows."""

import collections
import os
import random
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from gridrisk.llm import jobs, ranked_search, spelling, word_bpe

SEARCH_SQL = (Path(ranked_search.__file__).parent / "sql" / "ranked_search.sql").read_text()
# Texts made up for the tests: odd white space, marks, repeated rows, one long text.
ODD_TEXTS = [None, "", " \n\t", "one", "One two, TWO three!", "É é 12 a_b", "tie tie", "tie tie", "x\x1cy\x85z w",
             "long " * 3000 + "tail"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 8))) for _ in range(80)]
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)]
    rows += [(100 + i, " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(300)]
    rows += [(1000 - i, rows[20][1]) for i in range(50)]  # copies, all with one score
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, rank string, n int").repartition(3)


def table(spark, docs, name, con, tmp_path):
    docs.toPandas().to_parquet(tmp_path / f"{name}.parquet")
    con.execute(f"create view {name} as select * from '{tmp_path}/{name}.parquet'")


def test_search_equals_scoring_every_document(spark, docs, tmp_path, monkeypatch):
    texts = [t for (t,) in docs.select("text").filter("doc_id > 100").limit(30).collect()] + [None, "", "unseenterm", "tie TIE é"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    con = duckdb.connect()
    table(spark, docs, "documents", con, tmp_path)
    table(spark, items, "benchmark", con, tmp_path)
    want = sorted(con.sql(SEARCH_SQL).fetchall())
    assert sorted(map(tuple, ranked_search.searched(docs, items).collect())) == want
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", 500)  # several passes over the documents
    assert sorted(map(tuple, ranked_search.searched(docs, items).collect())) == want


def test_search_of_nothing(spark, docs):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.searched(docs.limit(0), items).count() == 0
    assert ranked_search.searched(docs, items.limit(0)).count() == 0
    names = docs.select(F.when(F.col("doc_id") > 5, F.col("doc_id").cast("string")).alias("doc_id"), "text")
    found = ranked_search.searched(names, spark.createDataFrame([("a", "one tie")], "item_id string, text string"))
    assert [r.doc_id for r in found.orderBy("rank").collect()] == ["6", "7", None, None]


def test_benchmark_search_job(spark, small):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"create view {name} as select * from '{small}/{name}.parquet'")
    got = jobs.benchmark_search(spark, small)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(con.sql(SEARCH_SQL).fetchall())


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def variants_by_all_pairs(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    counts = {"".join(rng.choice("abé") for _ in range(rng.choice([6, 6, 7, 8, 9]))): rng.choice([5, 6, 30, 30, 200, 2000])
              for _ in range(500)}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert set(map(tuple, spelling.grouped(frame).collect())) == variants_by_all_pairs(counts)


def test_variants_of_documents(spark):
    # Misspellings made up for the test.
    rows = [("Feather! feather " * 20,), ("feathr fether\n" * 6,), (None,), ("",), ("feathér short feathers " * 5,), ("rarely",)]
    counts = collections.Counter(w for (t,) in rows for w in re.findall("[a-zà-ÿ]{6,}", (t or "").lower()))
    got = spelling.variants(spark.createDataFrame(rows, "text string"))
    assert set(map(tuple, got.collect())) == variants_by_all_pairs({w: n for w, n in counts.items() if n >= 5})
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokens_equal_the_library(spark, docs, vocabulary):
    from tokenizers import Tokenizer

    library, bpe, rng = Tokenizer.from_file(vocabulary), word_bpe.compiled(vocabulary), random.Random(6)
    alphabets = ["ab", "aehilnorst", "abcdefghijklmnopqrstuvwxyz", "a 'sTé<|endoftext|>", "漢字ΑΣσς01 .,!\x1c\x85\xa0İ"]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(40))) for _ in range(500)]
    texts += ["".join(rng.choices(a, k=30)) for a in alphabets for _ in range(300)] + ["<|endoftext|>x<|startoftext|>", "ab" * 9000]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text).tolist() == want, text
        assert bpe.decode(want) == library.decode(want, skip_special_tokens=False)
    rows = word_bpe.decoded(word_bpe.encoded(docs.withColumn("decoded", F.lit(1)), bpe), bpe)
    assert rows.columns == ["doc_id", "rank", "n", "token_ids", "decoded"]
    given = {i: t for i, t in docs.select("doc_id", "text").collect()}
    for row in rows.collect():
        ids = library.encode(given[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.token_ids, row.decoded, row["rank"]) == (ids, library.decode(ids, skip_special_tokens=False), "x")
    assert word_bpe.encoded(docs.limit(0), bpe).count() == 0


def test_word_tokens_refuse_other_vocabularies(vocabulary):
    with pytest.raises(ValueError, match="word ends"):
        word_bpe.compiled(vocabulary.replace("word_bpe_49k", "byte_bpe_50k"))


def test_word_token_digests_job(spark, small, vocabulary):
    from hashlib import sha256

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in jobs.word_token_digests(spark, small).collect():
        ids = library.encode(given[row.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row.asDict() == {"doc_id": row.doc_id, "n_tokens": len(ids), "ids_sha256": sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                "decoded_sha256": sha256(text.encode()).hexdigest()}
