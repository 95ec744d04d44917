"""A Katz backoff language model over words, trained and evaluated as Spark jobs.

Counts are discounted by Good-Turing up to ``LOW`` occurrences. A word's
probability is looked up recursively:

1. after its predecessor, if the pair was seen: the discounted share of the pair;
2. else the predecessor's backoff weight times the probability without context.
   The weights are normalised exactly: after every word, probabilities sum to 1;
3. a word that training never saw has the mass that Good-Turing leaves for new words.

Pairs of all words are counted. Every task knows the ``VOCABULARY`` commonest words
with their weights, and the ``FREQUENT`` commonest pairs of them. All other pairs
are dealt to parts that grow in number with the corpus, and texts meet them there:

- pairs after a rare word lie in that word's part, which thus knows its weights;
- other pairs before a rare word lie in the part of the later word, as does its own
  count, written as a pair with the context 0;
- pairs of two common words are spread over all parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.corpus import release_memory, releasing, split_words, text_bytes
from eventsieve.session import run_dir

#: The token after the last word, and the context of the first; no word has white space.
END = b"\n"
LOW = 5
VOCABULARY = 65_000
FREQUENT = 200_000
#: Tokens of training for each part, and tokens a task reads before it hands them on.
PART_TOKENS = 3_000_000
BLOCK_TOKENS = 500_000
SPREAD = np.uint64(0x9E3779B97F4A7C15)
PACKED_PAIRS = "part long, contexts binary, words binary, counts binary, word_counts binary"


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for 0 to ``LOW`` occurrences, from how many items occur how often.

    Factors outside (0, 1], which uneven small counts can give, become 1.
    """
    factors = np.ones(LOW + 1)
    once = of_counts.get(1, 0)
    if once:
        rest = (LOW + 1) * of_counts.get(LOW + 1, 0) / once
        for r in range(1, LOW + 1):
            if of_counts.get(r) and rest < 1:
                turing = (r + 1) * of_counts.get(r + 1, 0) / (r * of_counts[r])
                factor = (turing - rest) / (1 - rest)
                factors[r] = factor if 0 < factor <= 1 else 1.0
    return factors


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts times their Good-Turing factor."""
    return n * np.append(factors, 1.0)[np.minimum(n, LOW + 1)]


def packed(values: np.ndarray) -> bytes:
    """Eight-byte numbers, compressed with bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(rows: pd.Series, kind: type = np.int64) -> np.ndarray:
    """The numbers of all rows of a packed column, one after the other."""
    found = [np.zeros(0, kind)]
    for data in rows:
        n = int.from_bytes(data[:8], "little")
        planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
        found.append(np.ascontiguousarray(planes.reshape(8, n).T).view(kind).ravel())
    return np.concatenate(found)


def find(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is among the sorted known ones, and whether it is."""
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    return at, known[at] == keys if len(known) else np.zeros(len(keys), dtype=bool)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of runs of equal neighbours, with their starts and ends."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return values[starts], starts, np.r_[starts[1:], len(values)][: len(starts)]


def encode(text: bytes, codes: dict[bytes, int]) -> np.ndarray:
    """Word numbers with the end token: codes in the vocabulary, negative numbers from 56-bit hashes for all other words."""
    words = split_words(text)
    words.append(END)
    found = np.fromiter(map(codes.get, words, repeat(0)), dtype=np.int64, count=len(words))
    rare = np.flatnonzero(found == 0)
    if len(rare):
        others = np.empty(len(rare), dtype=object)
        others[:] = [words[k] for k in rare.tolist()]
        found[rare] = ~(pd.util.hash_array(others, categorize=False) >> np.uint64(8)).view(np.int64)
    return found


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context.view(np.uint64) * SPREAD + word.view(np.uint64)


def part_of(place: np.ndarray, parts: int) -> np.ndarray:
    return ((place.view(np.uint64) * SPREAD >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def counted_pairs(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once, with the sum of its counts, in the order of their keys."""
    keys = pair_keys(context, word)
    order = np.argsort(keys)
    _, starts, _ = runs(keys[order])
    first = order[starts]
    return context[first], word[first], np.add.reduceat(n[order], starts) if len(starts) else n


def dealt(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """One row for each part: its number and its packed share of the columns."""
    order = np.argsort(part, kind="stable")
    for p, a, b in zip(*runs(part[order])):
        yield int(p), *(packed(c[order[a:b]]) for c in columns)


@dataclass
class KatzModel:
    """A trained model: tables of words and pairs, and the bounded part as arrays by word code."""

    words: DataFrame
    pairs: DataFrame
    parts: int
    tokens: int
    distinct: int
    codes: dict[bytes, int]
    counts: np.ndarray
    single: np.ndarray
    backoff: np.ndarray
    share: np.ndarray
    word_factors: np.ndarray
    pair_factors: np.ndarray
    unseen: float
    kept: float
    frequent_from: int

    def pair_counts(self) -> DataFrame:
        """(context, word, n) of every pair that training saw, with word numbers as ``encode`` gives them."""

        def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for row in single_rows(batches):
                context, word, n = (unpacked(row[c]) for c in ("contexts", "words", "counts"))
                yield pd.DataFrame({"context": context, "word": word, "n": n})[context != 0]

        return self.pairs.mapInPandas(unpack, "context long, word long, n long")


def single_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows one by one, as each may hold millions of pairs."""
    for batch in batches:
        for k in range(len(batch)):
            yield batch.iloc[k : k + 1]


def probabilities(n: np.ndarray, factors: np.ndarray, kept: float, tokens: int, unseen: float) -> np.ndarray:
    """Without context, of words that occur ``n`` times in training."""
    return np.where(n > 0, kept * discounted(n, factors) / max(tokens, 1), unseen)


def context_weights(n: np.ndarray, seen: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of one occurrence after each context, and the context's backoff weight.

    From the occurrences of its pairs, the same discounted, and the probability of their words without context.
    """
    left = 1 - seen / n
    # A context whose counts are all high keeps one occurrence for new successors;
    # one that every word has followed needs none.
    scale = np.where(left > 1e-9, 1.0, n / (n + 1))
    every = low > 1 - 1e-9
    scale = np.where(every, n / seen, scale)
    return scale / n, np.where(every, 1.0, (1 - scale * seen / n) / np.where(every, 1.0, 1 - low))


def blocks(batches: Iterator[pd.DataFrame], codes: dict[bytes, int], most: int) -> Iterator[tuple]:
    """Texts of about ``most`` tokens at a time: their ids and lengths, each token's predecessor, and the tokens."""
    ids: list = []
    held: list[np.ndarray] = []
    size = 0

    def block() -> tuple:
        word = np.concatenate(held)
        return pd.Series(ids).to_numpy(), np.array([len(t) for t in held]), np.r_[codes[END], word[:-1]], word

    for batch in batches:
        for doc, text in zip(batch.get("id", repeat(None)), batch["text"]):
            ids.append(doc)
            held.append(encode(text, codes))
            size += len(held[-1])
            if size > most:
                yield block()
                ids, held, size = [], [], 0
    if held:
        yield block()


def train(texts: DataFrame, vocabulary: int = VOCABULARY) -> KatzModel:
    """Count the column ``text`` (bytes) of all rows of ``texts`` and fit the model.

    ``vocabulary`` says how many words every task knows at once; it changes no probability.
    """
    spark = texts.sparkSession
    path = run_dir(spark, "ngrams")

    def table(df: DataFrame, order: int) -> DataFrame:
        df.write.parquet(f"{path}/order={order}")
        return spark.read.schema(df.schema).parquet(f"{path}/order={order}")

    @releasing
    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(split_words(text))
            counts[END] += len(batch)
            if len(counts) > PART_TOKENS // 8:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    counted = texts.mapInPandas(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = table(counted, 1)
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.orderBy(F.col("word") != F.lit(END), F.desc("n"), "word").limit(min(vocabulary, VOCABULARY)).collect()
    codes = {bytes(r["word"]): k + 1 for k, r in enumerate(common)} or {END: 1}
    counts = np.zeros(len(codes) + 1, dtype=np.int64)
    counts[1 : len(common) + 1] = [r["n"] for r in common]
    parts = 1 + tokens // PART_TOKENS

    @releasing
    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, context, word in blocks(batches, codes, 3 * BLOCK_TOKENS):
            context, word, n = counted_pairs(context, word, np.ones(len(word), np.int64))
            place = np.where(word < 0, word, np.where(context < 0, context, pair_keys(context, word).view(np.int64)))
            yield pd.DataFrame(dealt(part_of(place, parts), context, word, n), columns=["part", "contexts", "words", "counts"])

    def add_counts(held: pd.DataFrame) -> pd.DataFrame:
        """The pairs of a part; those of two rare words go on to the part of the first one."""
        context, word, n = counted_pairs(*(unpacked(held[c]) for c in ("contexts", "words", "counts")))
        rare, number = np.unique(word[word < 0], return_inverse=True)
        totals = np.bincount(number, n[word < 0], len(rare)).astype(np.int64)
        word_n = np.zeros(len(word), np.int64)
        word_n[word < 0] = totals[number]
        part = np.full(len(word), held["part"].iloc[0])
        both = (context < 0) & (word < 0)
        part[both] = part_of(context[both], parts)
        own = np.full(len(rare), held["part"].iloc[0])
        columns = (context, np.zeros(len(rare), np.int64)), (word, rare), (n, totals), (word_n, totals)
        rows = list(dealt(np.r_[part, own], *map(np.concatenate, columns)))
        del context, word, n, number, word_n, part, both, columns
        release_memory()
        return pd.DataFrame(rows, columns=["part", "contexts", "words", "counts", "word_counts"])

    by_part = texts.mapInPandas(count_pairs, "part long, contexts binary, words binary, counts binary").groupBy("part")
    pairs = table(by_part.applyInPandas(add_counts, PACKED_PAIRS), 2)

    def count_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in single_rows(batches):
            context, word, n = (unpacked(row[c]) for c in ("contexts", "words", "counts"))
            values, number = np.unique(n[context != 0], return_inverse=True)
            common = ((context > 0) & (word > 0))[context != 0]
            yield pd.DataFrame({"n": values, "pairs": np.bincount(number), "common": np.bincount(number, common).astype(np.int64)})

    of_words = {r["n"]: r["count"] for r in words.where(F.col("n") <= LOW + 1).groupBy("n").count().collect()}
    of_pairs = pairs.mapInPandas(count_counts, "n long, pairs long, common long").groupBy("n").agg(
        F.sum("pairs").alias("pairs"), F.sum("common").alias("common")
    )
    of_pairs = of_pairs.toPandas().sort_values("n", ascending=False)
    frequent = of_pairs["n"][of_pairs["common"].cumsum() <= FREQUENT]
    word_factors, pair_factors = discounts(of_words), discounts(dict(zip(of_pairs["n"], of_pairs["pairs"])))
    missing = sum((1 - word_factors[r]) * r * of_words.get(r, 0) for r in range(1, LOW + 1)) / max(tokens, 1)
    # Without rare words Good-Turing leaves nothing for new ones; then they count as one occurrence.
    kept = 1.0 if missing > 0 else tokens / (tokens + 1)
    unseen = missing if missing > 0 else 1 / (tokens + 1)
    single = probabilities(counts, word_factors, kept, tokens, unseen)

    def sum_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in single_rows(batches):
            context, word, n, word_n = (unpacked(row[c]) for c in ("contexts", "words", "counts", "word_counts"))
            here = context > 0
            context, word, n, word_n = context[here], word[here], n[here], word_n[here]
            low = np.where(word > 0, single[np.maximum(word, 0)], probabilities(word_n, word_factors, kept, tokens, unseen))
            sums = [np.bincount(context, v, len(counts)) for v in (n, discounted(n, pair_factors), low)]
            at = np.flatnonzero(sums[0])
            yield pd.DataFrame({"context": at} | {c: v[at] for c, v in zip(("n", "seen", "low"), sums)})

    # One row per context, so at most one per word of the vocabulary.
    after = pairs.mapInPandas(sum_contexts, "context long, n double, seen double, low double").groupBy("context")
    after = after.agg(*[F.sum(c).alias(c) for c in ("n", "seen", "low")]).toPandas()
    share, backoff = np.zeros(len(counts)), np.ones(len(counts))
    at = after["context"].to_numpy(dtype=np.int64)
    share[at], backoff[at] = context_weights(*(after[c].to_numpy(dtype=float) for c in ("n", "seen", "low")))
    return KatzModel(
        words, pairs, parts, tokens, distinct, codes, counts, single, backoff, share, word_factors, pair_factors, unseen, kept,
        int(frequent.min()) if len(frequent) else tokens + 1,
    )


def score(docs: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every document, over its whole text.

    ``score`` is the model's log10 probability of the text with its end, and
    ``base_score`` that of word counts with one added to each. ``n_known`` counts
    tokens that training has seen. A null text is an empty one. Rows that repeat
    an id are scored as one document, and so are rows with a null id. An empty
    table gives no rows; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    codes, counts, parts, pair_factors = model.codes, model.counts, model.parts, model.pair_factors
    word_factors, kept, tokens, unseen, frequent_from = model.word_factors, model.kept, model.tokens, model.unseen, model.frequent_from
    size = model.tokens + model.distinct + 1
    log_base = np.log10((counts + 1) / size)
    # The place 0 stands for rare words, whose values are found in their parts.
    log_single = np.r_[0.0, np.log10(model.single[1:])]
    log_share, log_backoff = np.log10(np.maximum(model.share, 1e-300)), np.log10(model.backoff)
    log_base[0] = 0.0
    columns = ["n_tokens", "n_known", "base_score", "score"]

    def frequent_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in single_rows(batches):
            context, word, n = (unpacked(row[c]) for c in ("contexts", "words", "counts"))
            at = (context > 0) & (word > 0) & (n >= frequent_from)
            yield pd.DataFrame({"context": context[at], "word": word[at], "n": n[at]})

    top = model.pairs.mapInPandas(frequent_pairs, "context long, word long, n long").toPandas().astype("int64")
    top_contexts, top_words, top_n = (top[c].to_numpy(dtype=np.int64) for c in ("context", "word", "n"))
    top_keys = pair_keys(top_contexts, top_words)
    order = np.argsort(top_keys)
    top_keys = top_keys[order]
    top_logs = (np.log10(discounted(top_n, pair_factors)) + log_share[top_contexts])[order]

    @releasing
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One reading of the texts: what is known of them at once, and their other pairs dealt to parts.

        A block of documents has one row with their ids and four numbers for each of
        them in ``totals``, and a row for every part that holds some of their pairs.
        """
        first = TaskContext.get().partitionId() << 33
        for block, (ids, lengths, context, word) in enumerate(blocks(batches, codes, BLOCK_TOKENS), first):
            starts = np.cumsum(lengths) - lengths
            at, frequent = find(pair_keys(context, word), top_keys)
            code = np.maximum(word, 0)
            logs = log_single[code]
            logs[frequent] = top_logs[at[frequent]]
            known = (code > 0) & (counts[code] > 0)
            sums = [np.add.reduceat(v, starts) for v in (known.astype(float), log_base[code], logs)]
            rows = [(block % parts, block, ids, b"", b"", b"", packed(np.concatenate([lengths, *sums])))]
            doc = np.repeat(np.arange(len(lengths)), lengths)[~frequent]
            context, word = context[~frequent], word[~frequent]
            place = np.where(context < 0, context, np.where(word < 0, word, pair_keys(context, word).view(np.int64)))
            # After a rare word, a rare word's own count is looked up in its own part.
            both = (context < 0) & (word < 0)
            place, doc = np.r_[place, word[both]], np.r_[doc, doc[both]]
            context, word = np.r_[context, np.zeros(both.sum(), np.int64)], np.r_[word, word[both]]
            rows += [(p, block, [], *data, b"") for p, *data in dealt(part_of(place, parts), doc, context, word)]
            yield pd.DataFrame(rows, columns=["part", "block", "ids", "docs", "contexts", "words", "totals"])

    def score_part(held: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        contexts, words, n, word_n = (unpacked(known[c]) for c in ("contexts", "words", "counts", "word_counts"))
        keys = pair_keys(contexts, words)
        order = np.argsort(keys)
        keys, contexts, words, n, word_n = (v[order] for v in (keys, contexts, words, n, word_n))
        del order
        alone = np.where(words > 0, model_single[np.maximum(words, 0)], probabilities(word_n, word_factors, kept, tokens, unseen))
        # All pairs after a rare word are in its part, so its weights are too.
        rare, number = np.unique(contexts[contexts < 0], return_inverse=True)
        after = [np.bincount(number, v[contexts < 0], len(rare)) for v in (n, discounted(n, pair_factors), alone)]
        rare_share, rare_backoff = map(np.log10, context_weights(*after))
        # What a pair that was seen adds to the probability of its word without context.
        gains = np.log10(discounted(n, pair_factors)) - np.log10(alone)
        del contexts, words, word_n, alone, number, after
        found = []
        for row in held.itertuples(index=False):
            if row.totals:
                found.append((row.block, row.ids, b"", row.totals))
                continue
            doc, context, word = (unpacked([v]) for v in (row.docs, row.contexts, row.words))
            at, seen = find(pair_keys(context, word), keys)
            code = np.maximum(context, 0)
            share, backoff = log_share[code], log_backoff[code]
            place, there = find(context, rare)
            share[there], backoff[there] = rare_share[place[there]], rare_backoff[place[there]]
            logs = backoff
            logs[seen] = gains[at[seen]] + share[seen]
            logs[context == 0] = 0.0
            single = np.flatnonzero((context >= 0) & (word < 0))
            at, seen = find(pair_keys(np.zeros(len(single), np.int64), word[single]), keys)
            times = np.zeros(len(single), np.int64)
            times[seen] = n[at[seen]]
            logs[single] += np.log10(probabilities(times, word_factors, kept, tokens, unseen))
            is_known, base = np.zeros(len(word)), np.zeros(len(word))
            is_known[single], base[single] = times > 0, np.log10((times + 1) / size)
            order = np.argsort(doc, kind="stable")
            docs_here, starts, _ = runs(doc[order])
            sums = [np.add.reduceat(v[order], starts) for v in (is_known, base, logs)]
            found.append((row.block, [], packed(docs_here), packed(np.concatenate(sums))))
        del keys, n, gains
        release_memory()
        return pd.DataFrame(found, columns=["block", "ids", "docs", "totals"])

    def add_up(held: pd.DataFrame) -> pd.DataFrame:
        """The documents of a block with their totals, to which those of the parts are added."""
        whole = held["ids"].map(len).to_numpy() > 0
        ids = held["ids"][whole].iloc[0]
        sums = unpacked(held["totals"][whole], float).reshape(4, -1)
        for docs_here, totals in zip(held["docs"][~whole], held["totals"][~whole]):
            sums[1:, unpacked([docs_here])] += unpacked([totals], float).reshape(3, -1)
        return pd.DataFrame({"id": ids} | dict(zip(columns, sums))).astype({"n_tokens": "int64", "n_known": "int64"})

    model_single = model.single
    dealt_texts = texts.mapInPandas(
        deal, f"part long, block long, ids array<{kind}>, docs binary, contexts binary, words binary, totals binary"
    )
    scored = dealt_texts.groupBy("part").cogroup(model.pairs.groupBy("part")).applyInPandas(
        score_part, f"block long, ids array<{kind}>, docs binary, totals binary"
    )
    scored = scored.groupBy("block").applyInPandas(
        add_up, f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.groupBy(F.col("id").alias(id_col)).agg(*[F.sum(c).alias(c) for c in columns])
