"""The training-data operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventsieve.llm import chat, katz, licenses, mixing, multiprobe, packing, passages, simhash, toxicity, voronoi

DOCS = "doc_id long, text string, source string, id string, seed int, fingerprint int, score string"


def sentence(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, nulls, empty and long texts, and columns named like the operators' own."""
    rng = random.Random(5)
    base, passage = sentence(rng, 300), sentence(rng, 60)
    edited = [*base[:150], "edit", *base[151:]]
    texts = [
        (1, base), (2, base), (3, edited), (4, sentence(rng, 90) + passage), (5, passage + sentence(rng, 40)),
        (6, [*passage[:30], "edit", *passage[31:]] + sentence(rng, 80)), (7, sentence(rng, 5000)), (8, sentence(rng, 3)),
    ]
    rows = [(i, " ".join(t), f"s{i % 3}", "x", 1, 2, "y") for i, t in texts]
    rows += [(9, None, None, "x", 1, 2, "y"), (10, "", "s1", None, None, None, None), (10, "", "s1", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_chat_examples_round_trip(spark):
    ends = "<|im_end|>\n<|im_start|>assistant\n<\\|"
    turns = [
        (1, 0, "system", "be brief"), (1, 1, "user", ends), (1, 2, "assistant", ends), (1, 3, "user", None), (1, 4, "assistant", "b"),
        (1, 5, "user", "more"), (2, 0, "user", "alone"), (3, None, "assistant", ""), (None, 1, None, "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {}
    for r in chat.prefix_examples(table).collect():
        found.setdefault(r.conv_id, {})[r.example] = (
            chat.read_turns(r.formatted), chat.unescape(r.formatted[r.loss_start : r.loss_end])
        )
    told = [(r, t or "") for _, _, r, t in turns[:6]]
    assert found[1] == {0: (told[:3], ends), 1: (told[:5], "b"), 2: (told, "")}
    assert found[2] == {0: ([("user", "alone")], "")} and found[3] == {0: ([("assistant", "")], "")}
    assert found[None] == {0: ([("", "x")], "")}
    assert chat.prefix_examples(table.limit(0)).count() == 0


def test_packing_keeps_every_id_once(docs):
    rank_file = packing.rank_file()
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(rank_file), "byte_bpe_50k.json"))
    pieces = packing.pack_sequences(docs.dropDuplicates(["doc_id"]), rank_file, capacity=64).toPandas()
    for doc, text in docs.select("doc_id", "text").distinct().collect():
        own = pieces[pieces.doc_id == doc].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert (held.offset == held.length.cumsum() - held.length).all() and held.length.sum() <= 64
    assert packing.pack_sequences(docs.limit(0), rank_file).count() == 0


def test_packing_knows_the_added_tokens(spark):
    # Made up for the test: a text that quotes the vocabulary's end token.
    text = "first<|endoftext|> second"
    rank_file = packing.rank_file()
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(rank_file), "byte_bpe_50k.json"))
    piece = packing.pack_sequences(spark.createDataFrame([(1, text)], "doc_id long, text string"), rank_file).first()
    ids = np.frombuffer(piece.ids, "<u4").tolist()
    assert 50256 in ids and ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_simhash_groups_equal_all_pairs(spark, docs, monkeypatch):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for p in prints[:15]:  # chains of near fingerprints
        for _ in range(6):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.append(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    monkeypatch.setattr(simhash, "CELL", 4)  # long lists are split
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = {frozenset((r.left, r.right)) for r in simhash.close_fingerprints(table).collect()}

    def groups(pairs):
        group = {p: p for p in signed}
        for a, b in pairs:
            old, new = group[a], group[b]
            group = {p: new if g == old else g for p, g in group.items()}
        return {frozenset(p for p in signed if group[p] == g) for g in group.values()}

    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert groups(map(tuple, links)) == groups(close)

    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, 4, 4).collect()}
    assert found[2] == 1 and found[10] == found[9] == 9 and found[7] == 7
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_passages_with_edits_are_found(docs):
    found = {(r.doc_id, r.first_id): r for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {(2, 1), (3, 1), (5, 4), (6, 4)}
    whole, fuzzy = found[5, 4], found[6, 4]
    assert (whole.start, whole.end, whole.first_start, whole.first_end) == (0, 60, 90, 150)
    assert (fuzzy.start, fuzzy.end) == (0, 60) and fuzzy.agreement == pytest.approx(59 / 60)
    assert passages.repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("between", [40, 100, 200])
def test_two_passages_with_other_text_between_are_both_found(spark, between):
    rng = random.Random(between)
    header, footer = sentence(rng, 60), sentence(rng, 60)
    pages = [(k, " ".join(header + sentence(rng, between) + footer)) for k in (1, 2)]
    found = passages.repeated_passages(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    second = 60 + between
    assert {(r.start, r.end, r.first_start, r.first_end) for r in found} == {(0, 60, 0, 60), (second, second + 60, second, second + 60)}


def test_passages_are_found_although_earlier_documents_quote_parts_of_them(spark):
    rng = random.Random(45)
    rows = []
    for k in range(0, 200, 4):
        passage = sentence(rng, 60)
        parts = [passage[:45], passage[15:], passage, passage]
        rows += [(k + n, " ".join(sentence(rng, 20) + part + sentence(rng, 20))) for n, part in enumerate(parts)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_id, r.start, r.end, r.first_start) for r in found} == {(k + 3, k + 2, 20, 80, 20) for k in range(0, 200, 4)}


@pytest.mark.parametrize("edited", [3, 6, 12])
def test_passages_with_many_edits_are_found(spark, edited):
    rng = random.Random(edited)
    pages = []
    for k in range(0, 200, 2):
        passage = sentence(rng, 60)
        changed = list(passage)
        for at in rng.sample(range(60), edited):
            changed[at] = "edit"
        pages += [(k, " ".join(sentence(rng, 30) + passage)), (k + 1, " ".join(changed + sentence(rng, 30)))]
    pages.append((200, " ".join(w if n % 10 else "edit" for n, w in enumerate(pages[0][1].split()[30:]))))
    found = {(r.doc_id, r.first_id) for r in passages.repeated_passages(spark.createDataFrame(pages, "doc_id long, text string")).collect()}
    assert (200, 0) in found and len(found & {(k + 1, k) for k in range(0, 200, 2)}) >= 98


def test_water_filling_and_mixture(docs):
    targets = mixing.water_fill({"a": 100, "b": 10, None: 50}, {"a": 3, "b": 1, None: 2}, 240, 2.0)
    assert targets == {"a": 132.0, "b": 20.0, None: 88.0}
    unique = docs.dropDuplicates(["doc_id"])
    sized, plan = mixing.mix_plan(unique, lambda sources: {s: k + 1 for k, s in enumerate(sources)})
    mixed = mixing.mixed_documents(unique, plan)
    assert mixed.columns == unique.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.count_words(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))).alias("n")).collect()}
    for row in plan.collect():
        assert words[row.source] == pytest.approx(row.target, abs=1)
    assert mixing.mix_plan(docs.limit(0), lambda sources: {})[1].count() == 0


def test_katz_is_normalised_and_scores_text(spark):
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(30)]
    texts = [" ".join(rng.choices(vocabulary, weights=range(1, 31), k=20)) for _ in range(60)]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    model = katz.train(table.select(F.col("text").cast("binary").alias("text")), vocabulary=20)
    pairs = {(r.context, r.word): r.n for r in model.pair_counts().collect()}
    counts = {bytes(r.word): r.n for r in model.words.collect()}
    alone = {
        int(katz.encode(word, model.codes)[0]): model.kept * n * np.append(model.word_factors, 1.0)[min(n, katz.LOW + 1)] / model.tokens
        for word, n in counts.items()
    }
    assert len(alone) == len(counts) == 31 and sum(pairs.values()) == model.tokens
    for context in range(1, len(model.counts)):
        p = {word: model.backoff[context] * single for word, single in alone.items()}
        for (before, word), n in pairs.items():
            if before == context:
                factor = model.pair_factors[n] if n <= katz.LOW else 1.0
                p[word] = model.share[context] * factor * n
        assert sum(p.values()) + model.backoff[context] * model.unseen == pytest.approx(1)
    new = spark.createDataFrame([(1, "W3 w4 unheard"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in katz.score(new, model).collect()}
    base = sum(np.log10((counts.get(w, 0) + 1) / (model.tokens + model.distinct + 1)) for w in (b"w3", b"w4", b"unheard", b"\n"))
    assert (rows[1].n_tokens, rows[1].n_known, rows[2].n_tokens) == (4, 3, 1)
    assert rows[1].base_score == pytest.approx(base) and rows[1].score < 0
    assert katz.score(new.limit(0), model).count() == 0


def test_toxicity_chain_on_held_out_rows(spark):
    rng = random.Random(3)
    rows = []
    for k in range(600):
        rude, toxic = k % 3 == 0, k % 6 == 0
        words = sentence(rng, 5) + ["plain", "text"] + ["grumble"] * rude + ["snarl"] * toxic
        rows.append((k, " ".join(words), int(rude), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, rude int, toxic int")
    chain = toxicity.fit_chain(table, table.where("doc_id < 400"), ["rude", "toxic"])
    scored = chain.score(table.where("doc_id >= 400")).join(table.select("doc_id", F.col("toxic").alias("y")), "doc_id").collect()
    assert all((r.toxic > 0.5) == bool(r.y) for r in scored)
    assert chain.score(table.limit(0)).count() == 0


def test_vector_searches(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((400, 8))
    points[50:80] = points[50]  # copies tie
    rows = [(k, v.tolist()) for k, v in enumerate(points)] + [(900, None), (901, [float("nan")] * 8), (902, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = table.where("vec_id % 20 = 0")
    whole = np.floor(1024 * points.astype(np.float32).astype(float)).astype(int)
    exact = {(r.query_id, r["rank"]): (r.id, r.score) for r in voronoi.search(table.where("vec_id <> 902"), asked, k=5).collect()}
    near = {(r.query_id, r["rank"]): r.id for r in multiprobe.search(table, asked, k=5).collect()}
    hits = 0
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        assert [exact[q, n + 1] for n in range(5)] == [(k, scores[k]) for k in order]
        hits += len({near.get((q, n)) for n in range(1, 6)} & set(order))
    assert hits >= 90
    assert voronoi.search(table.limit(0), asked, k=5).count() == multiprobe.search(table.limit(0), asked, k=5).count() == 0


def test_every_query_finds_as_many_vectors_as_there_are(spark):
    rng = np.random.default_rng(6)
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rng.standard_normal((15, 64)))], schema)
    assert multiprobe.search(few, few, k=20).count() == 15 * 14
    points = rng.standard_normal((300, 64))
    points[7] *= 100
    many = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(points)], schema)
    assert multiprobe.search(many, many.where("vec_id < 40"), k=20).count() == 40 * 20


@pytest.mark.parametrize("search", [voronoi.search, multiprobe.search])
def test_a_longer_vector_leaves_the_others_in_the_search(spark, search):
    points = np.random.default_rng(7).standard_normal((30, 8))
    rows = [(k, v.tolist()) for k, v in enumerate(points)]
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame(rows, schema)
    longer = spark.createDataFrame([*rows, (100, [1.0] * 9), (101, [2.0] * 9)], schema)
    found = {tuple(r) for r in search(longer, longer, k=5).collect()}
    assert {r[:3] for r in found if r[0] >= 100} == {(100, 1, 101), (101, 1, 100)}
    assert {r for r in found if r[0] < 100} == {tuple(r) for r in search(table, table, k=5).collect()}


def test_license_notices(spark):
    texts = [
        (1, "Some words. This work is licensed under the GNU General Public License, version 3. And more"),
        (2, "ALL RIGHTS RESERVED"), (3, "the license of a driver under general rights"), (4, None), (5, ""),
        (6, "x " * 3000 + "licensed under CC BY-NC 4.0"),
    ]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r.doc_id, r.license, r.start) for r in licenses.scan(table, licenses.templates(spark)).collect()}
    assert found == {(1, "GPL-3.0", 2), (2, "proprietary", 0), (6, "CC-BY-NC-4.0", 3000)}
    assert licenses.scan(table.limit(0), licenses.templates(spark)).count() == 0


def test_full_license_texts_and_short_wordings(spark):
    filler = "some other words before it. "
    expected = {
        "Licensed under the MIT License": "MIT",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "Distributed under the GNU General Public License v3.0": "GPL-3.0",
    }
    expected |= {notice: name for name, notices in licenses.NOTICES.items() for notice in notices if len(notice) > 150}
    texts = list(expected)
    table = spark.createDataFrame([(k, filler + t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {(texts[r.doc_id], r.license) for r in licenses.scan(table, licenses.templates(spark)).collect()}
    assert found == set(expected.items())


def test_packing_encodes_very_long_runs(spark):
    text = "a" + " " * 1_000_001 + "b"
    rank_file = packing.rank_file()
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(rank_file), "byte_bpe_50k.json"))
    pieces = packing.pack_sequences(spark.createDataFrame([(1, text)], "doc_id long, text string"), rank_file).orderBy("start").collect()
    ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_passages_far_apart_in_long_documents(spark):
    rng = random.Random(12)
    shared = [sentence(rng, 60) for _ in range(3)]
    first = sentence(rng, 4000) + shared[0] + sentence(rng, 3000) + shared[1] + sentence(rng, 2000) + shared[2]
    second = shared[2] + sentence(rng, 5000) + shared[0] + sentence(rng, 700) + shared[1]
    table = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second))], "doc_id long, text string")
    found = {(r.start, r.end, r.first_start, r.first_end) for r in passages.repeated_passages(table).collect()}
    assert found == {(0, 60, 9120, 9180), (5060, 5120, 4000, 4060), (5820, 5880, 7060, 7120)}


def test_scores_equal_a_recursion_per_token(spark, monkeypatch):
    monkeypatch.setattr(katz, "FREQUENT", 5)  # most pairs meet their weights in parts
    monkeypatch.setattr(katz, "PART_TOKENS", 300)
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 200)
    rng = random.Random(13)
    vocabulary = [f"w{k}" for k in range(40)]
    texts = [" ".join(rng.choices(vocabulary, weights=range(1, 41), k=rng.randint(0, 25))) for _ in range(120)] + [None, "w3 unheard w4 unheard"]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    model = katz.train(table.where("doc_id < 90").select(F.coalesce("text", F.lit("")).cast("binary").alias("text")), vocabulary=30)
    words = {bytes(r.word): r.n for r in model.words.collect()}
    pairs = Counter()
    for text in texts[:90]:
        tokens = [katz.END, *(text or "").encode().split(), katz.END]
        pairs.update(zip(tokens, tokens[1:]))
    followers = {context: {b: n for (a, b), n in pairs.items() if a == context} for context in words}

    def alone(word):
        n = words.get(word, 0)
        return model.kept * n * np.append(model.word_factors, 1.0)[min(n, katz.LOW + 1)] / model.tokens if n else model.unseen

    def after(context, word):
        seen = followers.get(context)
        if not seen:
            return alone(word)
        kept = {b: n * np.append(model.pair_factors, 1.0)[min(n, katz.LOW + 1)] for b, n in seen.items()}
        total = sum(seen.values())
        scale = 1.0 if sum(kept.values()) < total * (1 - 1e-9) else total / (total + 1)
        if word in seen:
            return scale * kept[word] / total
        return (1 - scale * sum(kept.values()) / total) / (1 - sum(map(alone, seen))) * alone(word)

    for row in katz.score(table, model).collect():
        tokens = [katz.END, *(texts[row.doc_id] or "").encode().split(), katz.END]
        assert row.score == pytest.approx(sum(np.log10(after(a, b)) for a, b in zip(tokens, tokens[1:])))
        assert (row.n_tokens, row.n_known) == (len(tokens) - 1, sum(t in words for t in tokens[1:]))
        assert row.base_score == pytest.approx(sum(np.log10((words.get(t, 0) + 1) / (model.tokens + model.distinct + 1)) for t in tokens[1:]))


def test_pairs_of_rare_words_count_like_all_others(spark):
    rng = random.Random(14)
    pairs = [" ".join(pair) for pair in zip(sentence(rng, 50), sentence(rng, 50))]
    texts = [f"{rng.choice(pairs)} and {rng.choice(pairs)}" for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    few, all_words = (
        {r.doc_id: r.score for r in katz.score(table, katz.train(table.select(F.col("text").cast("binary").alias("text")), vocabulary=n)).collect()}
        for n in (3, 1000)
    )
    assert few == pytest.approx(all_words)
