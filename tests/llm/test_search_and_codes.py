"""Lexical search, vector codes and token counts against brute force and the tokenizer's library, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventsieve.llm import cover_tree, jobs, lexical, multiprobe, token_counts, vectors

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def own_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_search(docs, items, k):
    bags = [(i, Counter(own_terms(t))) for i, t in docs]
    lengths = [sum(b.values()) for _, b in bags]
    n, total = sum(x > 0 for x in lengths), max(sum(lengths), 1)
    df = Counter(t for _, b in bags for t in b)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(own_terms(text))
    found = set()
    for item, asked in wanted.items():
        scores = []
        for (doc, bag), length in zip(bags, lengths):
            m = 10 + 90 * length * n // total
            s = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in asked if t in bag
            )
            if s > 0 and doc is not None:
                scores.append((-s, doc))
        found |= {(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("block_terms", [200_000, 20])
def test_lexical_search_equals_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block_terms)
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(60)] + ["Été", "ÉTÉ", "a1", "A1"]
    texts = [" ,.".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(150)]
    docs = [(k, t) for k, t in enumerate(texts)] + [(1000 + k, texts[3]) for k in range(40)]
    docs += [(2000 + k, texts[3] + f"\nother{k}") for k in range(20)] + [(3000, None), (3001, ""), (None, texts[5]), (7, texts[7])]
    items = [(k, " ".join(rng.sample(vocabulary, 8))) for k in range(12)] + [(1, "w5"), (None, "w7 w7"), (20, None), (21, "unheard")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, id string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in lexical.search(table, asked, k=10).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_search(docs, items, 10)
    assert lexical.search(table.limit(0), asked).count() == lexical.search(table, asked.limit(0)).count() == 0


def plain_quantizer(vectors, parts, entries, rounds):
    """Lloyd rounds by comparing all pairs; vectors are whole numbers in order of their ids."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        near = squares.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    if (near[:, p] == e).any():
                        books[p, e] = cut[near[:, p] == e, p].sum(axis=0) // (near[:, p] == e).sum()
    return near, squares.min(axis=2).sum(axis=1), books


def test_vector_codes_equal_plain_lloyd_rounds(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK", 70)
    rng = np.random.default_rng(3)
    points = np.r_[rng.normal(size=(300, 16)), rng.normal(size=(5, 16)).repeat(60, axis=0)].astype(np.float32)
    points[40] = points[41]  # equal first entries tie
    rows = [(k, v.tolist(), k % 3 or None, "x") for k, v in enumerate(points)]
    rows += [(900, None, 1, "x"), (901, [float("nan")] * 16, 1, "x"), (902, [1.0] * 15 + [None], 1, "x"), (903, [1.0] * 17, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code int, error string").repartition(4)
    coded, books = cover_tree.quantize(table.drop("code", "error"), parts=4, entries=20)
    near, error, own = plain_quantizer(np.floor(points.astype(float) * 256).astype(int), 4, 20, 2)
    assert (books == own).all()
    found = {r.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert found == {k: (near[k].tolist(), error[k]) for k in range(len(points))}
    assert cover_tree.quantize(table.drop("code", "error").limit(0))[0].count() == 0
    few, books = cover_tree.quantize(table.drop("code", "error").where("vec_id < 3"), parts=5)
    assert few.agg(F.sum("error")).first()[0] == 0 and books.shape == (5, 3, 4)


def test_token_counts_equal_the_library(spark):
    rng = random.Random(9)
    # Made up for the test: pieces that meet the splitter's cases, among them the vocabulary's end token.
    pieces = ["a", " ", "  ", "\n", "\r\n", "\t", " ", "'", "'s", "'re", "'ll", "'r", "'l", "e", "l", "12", "½", "é", "日本", "!", "?!", "the",
              "ing", "zq", "🙂", "́", "aaaa", "==", "<|endoftext|>", "<|end"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 50))) for _ in range(3000)]
    texts += ["", None, "a" * 70_001, " " * 1_000_000, "ab" * 30_000, "".join(rng.choices("abcdefgh", k=50_000))]
    texts += ["".join(chr(rng.randint(1, 0xD7FF)) for _ in range(20_000))]
    table = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    path = token_counts.vocabulary_file()
    library = Tokenizer.from_file(path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table, path).collect()}
    plain = [t or "" for t in texts]
    encoded = library.encode_batch(plain, add_special_tokens=False)
    assert found == {k: (len(t.encode()), len(e.ids)) for k, (t, e) in enumerate(zip(plain, encoded))}
    assert token_counts.count_tokens(table.limit(0), path).count() == 0


def test_states_are_compiled_anew_when_there_are_many(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    library = Tokenizer.from_file(token_counts.vocabulary_file())
    counter = token_counts.WordCounter(library)
    words = ["tokenization", "internationalisation", "zqxjkvzqxjkvzqxjkv", "a" * 500]
    assert counter(words).tolist() == [len(library.encode(w, add_special_tokens=False).ids) for w in words]


def test_jobs_return_what_they_promise(spark, odd):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    found = {tuple(r) for r in jobs.ranked_documents(spark, odd).collect()}
    assert found == brute_search(documents.items(), items, 10)

    library = Tokenizer.from_file(token_counts.vocabulary_file())
    for row in jobs.document_tokens(spark, odd).collect():
        count = len(library.encode(documents[row.doc_id] or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.over_limit) == (count, count > 512)

    coded = jobs.vector_codes(spark, odd).toPandas()
    vectors = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null").orderBy("vec_id").toPandas()
    vectors = vectors[[np.isfinite(np.array(v, float)).all() for v in vectors["embedding"]]]
    near, error, _ = plain_quantizer(np.floor(np.stack(vectors["embedding"]).astype(float) * 256).astype(int), 16, 64, 2)
    coded = coded.sort_values("vec_id")
    assert coded["code"].tolist() == [bytes(c.astype(np.uint8)).hex() for c in near] and coded["error"].tolist() == error.tolist()
    sums = coded.groupby("label", dropna=False)["error"].transform("sum")
    assert (sums == coded["label_error"]).all() and coded["codebooks_sha256"].nunique() == 1


@pytest.mark.parametrize("copies", [False, True])
def test_many_queries_at_one_block_need_little_memory(copies):
    rng = np.random.default_rng(3)
    held = np.repeat(rng.normal(size=(1, 8)), 4000, axis=0) if copies else rng.normal(size=(4000, 8))
    asked = rng.normal(size=(5000, 8))
    tracemalloc.start()
    query, found, score = vectors.best(np.arange(5000) + 10_000, asked, np.arange(4000), held, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150_000_000
    assert len(query) == 15_000 and (np.diff(query) >= 0).all()
    for k in (0, 4999):
        products = (asked[k] * held).sum(axis=1)
        expected = np.lexsort((np.arange(4000), -products))[:3]
        assert found[3 * k : 3 * k + 3].tolist() == expected.tolist() and score[3 * k] == products[expected[0]]


def test_neighbours_found_over_many_small_batches(spark, monkeypatch):
    """Rows and visitors of a bucket come in any number of batches, and found ones are merged on the way."""
    rng = np.random.default_rng(4)
    table = np.round(rng.normal(size=(300, 6)), 2)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(table)], "vec_id long, embedding array<double>")
    expected = {tuple(r) for r in multiprobe.search(rows, rows.where("vec_id % 5 = 0"), k=4).select("query_id", "rank", "id").collect()}
    monkeypatch.setattr(multiprobe, "PROBE_ROWS", 7)
    monkeypatch.setattr(multiprobe, "FOUND_ROWS", 50)
    monkeypatch.setattr(multiprobe, "BLOCK_ROWS", 40)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        found = multiprobe.search(rows, rows.where("vec_id % 5 = 0"), k=4).select("query_id", "rank", "id").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(expected) == 240 and {tuple(r) for r in found} == expected
