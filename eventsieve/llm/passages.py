"""Repeated passages across documents, by chaining shared word seeds.

1. Seeds are runs of ``SEED_WORDS`` words, short enough to lie between the edits of
   a passage that agrees to 80%. A run is kept if its smallest word code is its first
   or last one. That depends on the run alone, so edits around it don't matter, and
   keeps about half of all runs.
   Long seeds of ``LONG_WORDS`` words are added: one of every ``LONG_CHOICE`` runs of
   that length in a row. Only documents that hold nearly a whole passage share them.
2. Every seed is matched with its first occurrence (smallest id) in another
   document. A passage in thousands of documents thus gives as many matches as it
   has copies, never all pairs. Earlier documents that quote pieces of a passage
   take its short seeds, but not its long ones, which lead to the first whole copy.
3. The matches of a document pair are joined to runs, and those chained in the order
   of both documents; the best predecessor under a linear gap cost comes from a
   Fenwick tree.
4. Chains are aligned on the stretches of both documents around them: gaps are aligned
   from both sides and the ends extended. The longest parts of a chain that agree well enough
   are its passages, so other text between two passages never hides them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.llm.corpus import release_memory, releasing, split_words, stored, text_bytes

SEED_WORDS = 4
#: A passage of ``LONG_WORDS + LONG_CHOICE - 1`` equal words (50) always has a long seed.
LONG_WORDS = 43
LONG_CHOICE = 8
LONG_BASE = 0x9E3779B97F4A7C15
#: Cost of each word between two runs, and the most words in a row that an alignment may fail on at its ends.
GAP_COST = 0.1
GIVE_UP = 12
#: Bytes of text whose seeds are matched together, and words a task reads before it hands their seeds on.
PART_BYTES = 8_000_000
BLOCK_WORDS = 700_000
#: Words around a chain that its alignment may extend into. Words further on that agree have seeds, so they
#: belong to another chain.
MARGIN = 200


def word_codes(text: bytes) -> np.ndarray:
    words = split_words(text)
    return np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words))


def scrambled(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def long_seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the long seeds: the smallest hash of every ``LONG_CHOICE`` runs in a row."""
    count = len(codes) - LONG_WORDS + 1
    if count < LONG_CHOICE:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Sums of odd powers times codes: the difference of two sums, brought to the same power, depends on the run alone.
    powers = np.full(len(codes), LONG_BASE, np.uint64).cumprod()
    back = np.full(count, pow(LONG_BASE, -1, 1 << 64), np.uint64).cumprod()
    sums = np.r_[np.uint64(0), (powers * scrambled(codes.astype(np.uint64) + np.uint64(1))).cumsum()]
    runs = scrambled((sums[LONG_WORDS:] - sums[:count]) * back)
    choices = np.lib.stride_tricks.sliding_window_view(runs, LONG_CHOICE)
    at = np.unique(choices.argmin(axis=1) + np.arange(len(choices)))
    return runs[at], at


def seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of a text's seeds; none if it is shorter than one. Hashes of long seeds are odd, others even."""
    short, at = short_seeds(codes)
    long, long_at = long_seeds(codes)
    return np.r_[short & ~np.uint64(1), long | np.uint64(1)], np.r_[at, long_at]


def short_seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count = len(codes) - SEED_WORDS + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    mixed = codes * np.uint32(0x9E3779B1)
    inner = mixed[1 : count + 1]
    for k in range(2, SEED_WORDS - 1):
        inner = np.minimum(inner, mixed[k : k + count])
    at = np.flatnonzero(np.minimum(mixed[:count], mixed[SEED_WORDS - 1 :]) <= inner)
    runs = np.zeros(len(at), dtype=np.uint64)
    for k in range(SEED_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[at + k]
    return scrambled(runs), at


def joined(pair: np.ndarray, here: np.ndarray, there: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of matches of one document pair that are equally far apart in both documents.

    Returns the pairs and the runs' starts in both documents and lengths in words, in this order.
    """
    shift = here - there
    order = np.lexsort((here, shift, pair))
    pair, here, there, shift, length = (v[order] for v in (pair, here, there, shift, length))
    apart = np.r_[False, (np.diff(pair) != 0) | (np.diff(shift) != 0)]
    # One line on which the places of different pairs and shifts are too far apart to be joined.
    place = here + apart.cumsum() * int((here + length).max() + GIVE_UP + 1)
    ends = np.maximum.accumulate(place + length)
    first = np.flatnonzero(np.r_[True, place[1:] > ends[:-1] + GIVE_UP])
    length = ends[np.r_[first[1:], len(place)] - 1] - place[first]
    order = np.lexsort((there[first], here[first], pair[first]))
    first = first[order]
    return pair[first], here[first], there[first], length[order]


def chains(here: np.ndarray, there: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """Collinear chains of runs, best first; each run belongs to one chain at most.

    ``here`` is ascending. A chain's score is the words of its runs less the gap
    cost of the words between them in both documents. Runs may overlap by less than a seed.
    """
    if len(here) == 1:
        return [np.zeros(1, dtype=np.int64)]
    tails = there + length - SEED_WORDS
    values = np.unique(tails)
    size = len(values)
    ranks = (np.searchsorted(values, tails) + 1).tolist()
    reach = np.searchsorted(values, there).tolist()
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    words = length.tolist()
    score = [float(n) for n in words]
    before = [-1] * len(words)
    starts = (GAP_COST * (here + there)).tolist()
    ends = (GAP_COST * (here + there + 2 * length)).tolist()
    lasts = here + length - SEED_WORDS
    ended = np.argsort(lasts, kind="stable").tolist()
    lasts, group, done = lasts.tolist(), here.tolist(), 0
    for i in range(len(group)):
        while lasts[ended[done]] < group[i]:
            j = ended[done]
            entry, r = (score[j] + ends[j], j), ranks[j]
            while r <= size:
                if tree[r] < entry:
                    tree[r] = entry
                r += r & -r
            done += 1
        best, r = (-np.inf, -1), reach[i]
        while r:
            if tree[r] > best:
                best = tree[r]
            r -= r & -r
        gain = best[0] - starts[i]
        if gain > 0:
            score[i] += gain
            before[i] = best[1]
    used = [False] * len(group)
    found = []
    for end in np.argsort(-np.array(score), kind="stable").tolist():
        chain = []
        while end >= 0 and not used[end]:
            used[end] = True
            chain.append(end)
            end = before[end]
        if chain:
            found.append(np.array(chain[::-1]))
    return found


def stretch(a: np.ndarray, b: np.ndarray) -> int:
    """How far two texts can be read together from their start.

    Reading ends before ``GIVE_UP`` words in a row differ, at the best place to stop if an agreeing word makes up for two others.
    """
    n = min(len(a), len(b))
    stop = min(n, 256)
    while True:
        same = a[:stop] == b[:stop]
        hits = np.flatnonzero(same)
        breaks = np.flatnonzero(np.diff(hits, prepend=-1, append=stop) > GIVE_UP)
        if len(breaks) or stop == n:
            break
        stop = min(n, 4 * stop)
    read = int(np.r_[-1, hits][breaks[0]]) + 1 if len(breaks) else stop
    return int(np.argmax(np.r_[0, np.cumsum(np.where(same[:read], 2, -1))]))


def align(
    a: np.ndarray, b: np.ndarray, here: np.ndarray, there: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words around a chain side by side: their places in both texts, and whether they agree.

    Where one text has more words than the other, the other's place stands still.
    """
    left = stretch(a[: here[0]][::-1], b[: there[0]][::-1])
    at, at_there = int(here[0]) - left, int(there[0]) - left
    places, places_there, same = [], [], []

    def together(n: int) -> None:
        nonlocal at, at_there
        places.append(np.arange(at, at + n))
        places_there.append(np.arange(at_there, at_there + n))
        same.append(a[at : at + n] == b[at_there : at_there + n])
        at, at_there = at + n, at_there + n

    together(left)
    for i, j, n in zip(here.tolist(), there.tolist(), length.tolist()):
        overlap = max(at - i, at_there - j, 0)
        i, j, n = i + overlap, j + overlap, n - overlap
        gap, gap_there = a[at:i], b[at_there:j]
        short = min(len(gap), len(gap_there))
        head = gap[:short] == gap_there[:short]
        tail = gap[len(gap) - short :] == gap_there[len(gap_there) - short :]
        cut = int(np.argmax(np.r_[0, np.cumsum(head)] + np.r_[np.cumsum(tail[::-1])[::-1], 0]))
        together(cut)
        more, more_there = len(gap) - short, len(gap_there) - short
        if more or more_there:
            places.append(np.arange(at, at + more) if more else np.full(more_there, at))
            places_there.append(np.arange(at_there, at_there + more_there) if more_there else np.full(more, at_there))
            same.append(np.zeros(more + more_there, dtype=bool))
            at, at_there = at + more, at_there + more_there
        together(short - cut + n)
    together(stretch(a[at:], b[at_there:]))
    return np.concatenate(places), np.concatenate(places_there), np.concatenate(same)


def agreeing(same: np.ndarray, min_words: int, min_agreement: float) -> list[tuple[int, int]]:
    """The longest part of an alignment that agrees well enough, then the longest ones on both sides of it, and so on."""
    found, left = [], [(0, len(same))]
    while left:
        low, high = left.pop()
        if high - low < min_words:
            continue
        # A part agrees well enough if this sum is no lower at its end than at its start.
        level = np.r_[0.0, np.cumsum(same[low:high] - min_agreement)]
        start = np.searchsorted(-np.minimum.accumulate(level), -level - 1e-6)
        size = np.arange(len(level)) - start
        end = int(size.argmax())
        if size[end] < min_words:
            continue
        start, end = low + int(start[end]), low + end
        left += [(low, start), (end, high)]
        hits = np.flatnonzero(same[start:end])
        start, end = start + int(hits[0]), start + int(hits[-1]) + 1
        found.append((start, end))
    return sorted(found)


def repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_agreement: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Passages that an earlier document (by id) holds too, with few edits.

    Columns: the id, ``start`` and ``end`` (words, end exclusive), ``first_id``
    with ``first_start`` and ``first_end`` (the earlier passage) and
    ``agreement`` (the share of equal words). Passages have at least
    ``min_words`` words. White space and the case of A-Z don't count. Null and
    empty texts have no passages, repeats within one document don't count, and
    rows with a null id are left out, as are other columns. Repeated rows of one
    id count as one document. An empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text")).where("id is not null")

    spark = docs.sparkSession
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // PART_BYTES)

    @releasing
    def find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        words = 0
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                codes = word_codes(text)
                held.append((doc, *seeds(codes)))
                words += len(codes)
                if words > BLOCK_WORDS:
                    yield dealt(held)
                    held, words = [], 0
        if held:
            yield dealt(held)

    def dealt(held: list[tuple]) -> pd.DataFrame:
        """Seeds of many documents, one row per part: 48 bits of each hash, its place, and how many are from which document."""
        hashes, at = np.concatenate([h for _, h, _ in held]), np.concatenate([p for _, _, p in held]).astype(np.uint32)
        doc = np.repeat(np.arange(len(held)), [len(h) for _, h, _ in held])
        part = ((hashes >> np.uint64(48)) * np.uint64(parts) >> np.uint64(16)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        hashes, at, doc, part = hashes[order], at[order], doc[order], part[order]
        bounds = np.r_[np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        rows = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            own, counts = np.unique(doc[a:b], return_counts=True)
            short = hashes[a:b].view(np.uint16).reshape(-1, 4)[:, :3]
            rows.append((int(part[a]), [held[d][0] for d in own], counts.astype(np.int32), short.tobytes(), at[a:b].tobytes()))
        return pd.DataFrame(rows, columns=["part", "ids", "counts", "seeds", "places"])

    def match(held: pd.DataFrame) -> pd.DataFrame:
        """Every seed of a part that an earlier document has too, with its first occurrence."""
        short = np.frombuffer(b"".join(held["seeds"]), np.uint16).reshape(-1, 3)
        seed = np.zeros((len(short), 4), np.uint16)
        seed[:, :3] = short
        seed = seed.view(np.uint64).ravel()
        at = np.frombuffer(b"".join(held["places"]), np.uint32).astype(np.int32)
        names, doc = np.unique(np.concatenate(held["ids"].to_list()), return_inverse=True)
        doc = np.repeat(doc, np.concatenate(held["counts"].to_list()))
        order = np.lexsort((at, doc, seed))
        seed, at, doc = seed[order], at[order], doc[order]
        starts = np.flatnonzero(np.r_[True, seed[1:] != seed[:-1]])
        first = np.repeat(starts, np.diff(np.r_[starts, len(seed)]))
        later = doc != doc[first]
        first = first[later]
        place = np.where(seed[later] & np.uint64(1), -1 - at[later], at[later])
        found = pd.DataFrame({"id": names[doc[later]], "first_id": names[doc[first]], "at": place, "first_at": at[first]})
        del short, seed, at, doc, order, starts, first, later, place
        release_memory()
        return found

    dealt_seeds = texts.mapInPandas(
        find_seeds, f"part int, ids array<{kind}>, counts array<int>, seeds binary, places binary"
    )
    matches = (
        dealt_seeds.groupBy("part")
        .applyInPandas(match, f"id {kind}, first_id {kind}, at int, first_at int")
        .repartition("id", "first_id")
        .sortWithinPartitions("id", "first_id")
    )

    @releasing
    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            ids, others = rows["id"].to_numpy(), rows["first_id"].to_numpy()
            new = np.r_[True, (ids[1:] != ids[:-1]) | (others[1:] != others[:-1])]
            bounds = np.flatnonzero(new)
            yield chain_pairs(rows, bounds)
            held = rows.iloc[bounds[-1] :].reset_index(drop=True)
        if held is not None:
            yield chain_pairs(held, np.array([0, len(held)]))

    def chain_pairs(rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        end = int(bounds[-1])
        if not end:
            return pd.DataFrame([], columns=chain_columns)
        at, first_at = rows["at"].to_numpy(np.int64)[:end], rows["first_at"].to_numpy(np.int64)[:end]
        # The place of a long match is written as -1 - place.
        here, length = np.where(at < 0, -1 - at, at), np.where(at < 0, LONG_WORDS, SEED_WORDS)
        number = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        pairs, *all_runs = joined(number, here, first_at, length)
        starts = np.searchsorted(pairs, np.arange(len(bounds)))
        # A single seed is a turn of phrase; passages have several.
        several = (np.diff(starts) > 1) | (all_runs[2][starts[:-1]] > SEED_WORDS)
        found = []
        for k in np.flatnonzero(several).tolist():
            a, runs = bounds[k], tuple(v[starts[k] : starts[k + 1]] for v in all_runs)
            order = [c for c in chains(*runs) if len(c) > 1 or runs[2][c[0]] > SEED_WORDS]
            for near in stretches(order, runs):
                pair = rows["id"].iloc[a], rows["first_id"].iloc[a]
                low, first_low = (max(min(int(v[c[0]]) for c in near) - MARGIN, 0) for v in runs[:2])
                high, first_high = (max(int((v + runs[2])[c].max()) for c in near) + MARGIN for v in runs[:2])
                placed = [[(v[c] - start).tolist() for c in near] for v, start in zip(runs, (low, first_low, 0))]
                found.append((*pair, low, high, first_low, first_high, *placed))
        return pd.DataFrame(found, columns=chain_columns)

    def stretches(order: list[np.ndarray], runs: tuple[np.ndarray, ...]) -> list[list[np.ndarray]]:
        """Chains whose surroundings overlap in the later document, best first, as one stretch each."""
        lows = np.array([runs[0][c[0]] for c in order], dtype=np.int64) - MARGIN
        highs = np.array([(runs[0] + runs[2])[c].max() for c in order], dtype=np.int64) + MARGIN
        by_low = np.argsort(lows, kind="stable")
        apart = np.r_[False, lows[by_low][1:] > np.maximum.accumulate(highs[by_low])[:-1]][: len(order)]
        number = np.empty(len(order), dtype=np.int64)
        number[by_low] = np.cumsum(apart)
        return [[c for c, n in zip(order, number) if n == k] for k in range(int(apart.sum()) + 1 if order else 0)]

    runs_type = "array<array<int>>"
    chain_columns = ["id", "first_id", "low", "high", "first_low", "first_high", "at", "first_at", "lengths"]
    chain_types = [kind, kind, "int", "int", "int", "int", runs_type, runs_type, runs_type]
    chained = stored(matches.mapInPandas(chain, ", ".join(map(" ".join, zip(chain_columns, chain_types)))), "passage-chains")

    @F.pandas_udf(T.BinaryType())
    @releasing
    def short_codes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: word_codes(text).astype(np.uint16).tobytes())

    # Half of each word's code is enough to compare words that seeds already place side by side.
    coded = stored(texts.select(F.col("id").alias("key"), short_codes("text").alias("codes")), "word-codes")

    def with_words(rows: DataFrame, doc: str, low: str, high: str, name: str) -> DataFrame:
        """Adds the codes of the words from ``low`` to ``high`` of a document; only these are shuffled on."""
        joined = rows.join(coded, F.col(doc) == F.col("key"))
        return joined.withColumn(name, F.expr(f"substring(codes, 2 * {low} + 1, 2 * ({high} - {low}))")).drop("key", "codes")

    both = with_words(chained, "id", "low", "high", "words")
    both = with_words(both, "first_id", "first_low", "first_high", "first_words")

    @releasing
    def align_chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                a, b = np.frombuffer(row.words, np.uint16), np.frombuffer(row.first_words, np.uint16)
                spans: list[tuple[int, int]] = []
                for here, there, length in zip(row.at, row.first_at, row.lengths):
                    if any(s <= here[0] and here[-1] + length[-1] <= e for s, e in spans):
                        continue  # the same words, found again further on in the earlier document
                    places, first_places, same = align(a, b, here, there, length)
                    for low, high in agreeing(same, min_words, min_agreement):
                        start, end = int(places[low]), int(places[high - 1]) + 1
                        first_start, first_end = int(first_places[low]), int(first_places[high - 1]) + 1
                        if end - start >= min_words:
                            spans.append((start, end))
                            agreement = float(same[low:high].sum() / max(end - start, first_end - first_start))
                            place = start + row.low, end + row.low
                            first_place = first_start + row.first_low, first_end + row.first_low
                            found.append((row.id, *place, row.first_id, *first_place, agreement))
            yield pd.DataFrame(found, columns=["id", "start", "end", "first_id", "first_start", "first_end", "agreement"])

    passages = both.mapInPandas(
        align_chains,
        f"id {kind}, start long, end long, first_id {kind}, first_start long, first_end long, agreement double",
    ).distinct()
    return passages.withColumnRenamed("id", id_col)
