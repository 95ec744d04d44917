"""SimHash near-duplicates through an inverted index on fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``d`` bits agree in at least
``8 - d`` of their 8 bytes. The index therefore lists every fingerprint under
(byte positions, byte values) for a small set of position groups, chosen so that
any ``8 - d`` agreeing positions contain one group. Inside a list the shared
positional bytes of each pair are tallied, pairs with fewer than ``8 - d`` are
dropped, and the rest are verified by their bit distance.

Only distinct fingerprints enter the index, so exact copies cost nothing there.
Long lists are split into cells of two blocks each, so that every pair still
meets, but no task holds a whole list. A cell returns links that connect the same
fingerprints as all its close pairs would, at most one per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.llm.corpus import releasing, split_words, stored, text_bytes
from eventsieve.llm.graph import components

SEED = 42
#: Fingerprints of one list that are compared in one cell; longer lists are split.
CELL = 8192
#: For each byte place and value, the fingerprint bits it sets, highest first.
BITS = np.zeros((8, 256, 64), dtype=np.int64)
for _place in range(8):
    BITS[_place, :, 8 * _place : 8 * _place + 8] = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    stops = np.cumsum(lengths + 1) - 1
    starts = (stops - lengths).tolist()
    stops = stops[min(shingle_words, len(words)) - 1 :].tolist()
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, stops)])
    by_place = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    ones = sum(np.bincount(by_place[:, k], minlength=256) @ BITS[k] for k in range(8))
    return int(np.packbits(ones * 2 > len(stops)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row, over its whole text; a null text has no words."""

    @F.pandas_udf(T.LongType())
    @releasing
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(text, shingle_words) for text in batch], dtype="int64")

    return docs.select(docs[id_col].alias(id_col), of(text_bytes(text_col)).alias("fingerprint"))


def position_groups(matches: int, positions: int = 8) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``matches`` positions contain one of them.

    Groups are one smaller than ``matches``, which keeps lists short, and are
    picked greedily by how many of the still open position sets they serve.
    """
    size = max(1, matches - 1)
    groups = list(combinations(range(positions), size))
    open_sets = {frozenset(s) for s in combinations(range(positions), matches)}
    chosen = []
    while open_sets:
        best = max(groups, key=lambda g: sum(s.issuperset(g) for s in open_sets))
        chosen.append(best)
        open_sets = {s for s in open_sets if not s.issuperset(best)}
    return chosen


def connect(values: np.ndarray, max_distance: int) -> tuple[list[int], list[int]]:
    """Links that connect ``values`` exactly as all pairs within ``max_distance`` bits would.

    Each value looks once at those not reached yet, so a dense group of copies
    costs little more than its size.
    """
    left, right = [], []
    waiting = values
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            value = frontier.pop()
            differs = waiting ^ value
            shared = (differs.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            close = shared >= 8 - max_distance
            close[close] = np.bitwise_count(differs[close]) <= max_distance
            if close.any():
                found = waiting[close]
                waiting = waiting[~close]
                left += [int(value)] * len(found)
                right += found.tolist()
                frontier += list(found)
    return left, right


def close_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """(left, right) links between distinct values of ``fingerprint`` that connect all within ``max_distance`` bits.

    ``max_distance`` is at most 7, so that a close pair shares a byte.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be between 0 and 7")
    masks = [sum(0xFF << (8 * p) for p in group) for group in position_groups(8 - max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    index = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.posexplode(F.array(*[value.bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("positions", "bytes"),
    )
    long_lists = (
        index.groupBy("positions", "bytes")
        .count()
        .where(F.col("count") > CELL)
        .withColumn("blocks", F.ceil(F.col("count") / F.lit(CELL // 2)).cast("int"))
        .drop("count")
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other),
        )
    )
    dealt = (
        index.join(long_lists, ["positions", "bytes"], "left")
        .select("positions", "bytes", "fingerprint", F.explode(cells).alias("cell"))
        .repartition("positions", "bytes", "cell")
        .sortWithinPartitions("positions", "bytes", "cell")
    )

    @releasing
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = rows[["positions", "bytes", "cell"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            yield lists(rows["fingerprint"].to_numpy()[: starts[-1]], starts)
            held = rows.iloc[starts[-1] :]
        if held is not None:
            yield lists(held["fingerprint"].to_numpy(), np.array([0, len(held)]))

    def lists(values: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
        """Links within each run between two bounds."""
        values = values.astype(np.int64).view(np.uint64)
        left: list[int] = []
        right: list[int] = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 1:
                one, other = connect(values[a:b], max_distance)
                left += one
                right += other
        as_signed = lambda v: np.array(v, dtype=np.uint64).view(np.int64)
        return pd.DataFrame({"left": as_signed(left), "right": as_signed(right)})

    return dealt.mapInPandas(link, "left long, right long").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_distance`` differing bits, the row's own id included. Null and
    empty texts have fingerprint 0 and link like any other; repeated rows stay;
    null ids are never a component's name unless it has no other id. An empty
    table gives no rows; other input columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprint-ids")
    links = close_fingerprints(first, max_distance)
    groups = components(links.select(F.col("left").alias("src"), F.col("right").alias("dst")))
    named = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "group").select(F.col("fingerprint").alias("print"), "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("print")).select(id_col, "fingerprint", "component_id")
