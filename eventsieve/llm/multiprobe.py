"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each of ``TABLES`` tables hashes a vector by ``HASHES`` random projections cut
into intervals of ``WIDTH``. A query looks into its own bucket and into the
neighbouring ones it most likely missed its neighbours to: a perturbation's
expected success falls with the summed squared distances from the query to the
interval borders it crosses, so perturbations are visited in that order. The
candidates of all tables are merged and ranked by their exact inner product.
Queries that found too few go on to further buckets, in the end to all of them.

The largest inner product becomes the smallest distance when data vectors get one
more component that gives them all the same length, and queries a zero.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.corpus import stored
from eventsieve.llm.vectors import BLOCK_ROWS, best, matrix, ranked, usable

TABLES, HASHES, WIDTH, PROBES = 6, 8, 2.5, 60
#: How many times as many buckets a query visits if the first ones held too few vectors.
MORE = 16
#: Queries whose buckets are listed at once, and neighbours a task collects before it hands them on.
PROBE_ROWS, FOUND_ROWS = 1000, 1_000_000


def perturbations(offsets: np.ndarray, count: int) -> list[tuple[int, ...]]:
    """The ``count`` likeliest sets of steps to neighbouring intervals, the empty one first.

    ``offsets`` are a query's places within its intervals, in [0, 1). Step ``j``
    is down in projection ``j``, step ``j + len(offsets)`` is up.
    """
    hashes = len(offsets)
    cost = np.r_[offsets, 1 - offsets] ** 2
    order = np.argsort(cost).tolist()
    cost = cost[order].tolist()
    chosen: list[tuple[int, ...]] = [()]
    heap = [(cost[0], (0,))]
    while heap and len(chosen) < count:
        total, steps = heapq.heappop(heap)
        if len({order[s] % hashes for s in steps}) == len(steps):
            chosen.append(tuple(order[s] for s in steps))
        last = steps[-1]
        if last + 1 < 2 * hashes:
            heapq.heappush(heap, (total + cost[last + 1], (*steps, last + 1)))
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*steps[:-1], last + 1)))
    return chosen


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    seed: int = 11,
    probes: int = PROBES,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found for each query, itself left out.

    Null and zero vectors and those with null or non-finite components take no
    part. Vectors are compared with those of their own length. Equal scores go to smaller
    ids; rows that repeat an id count once. Fewer candidates than ``k`` are all
    returned; empty tables give no rows. ``queries`` has the columns of
    ``vectors``; others are ignored.
    """

    def clean(df: DataFrame) -> DataFrame:
        doubles = F.col(vector_col).cast("array<double>")
        rows = df.where(usable(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull())
        return rows.select(F.col(id_col).alias("id"), doubles.alias("vector"))

    data = clean(vectors)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    sizes = data.groupBy(F.size("vector")).agg(F.count("*"), F.max(length)).collect()
    rows, longest = sum(r[1] for r in sizes), {r[0]: r[2] for r in sizes}
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")

    def draw(size: int) -> tuple[np.ndarray, np.ndarray]:
        random = np.random.default_rng(seed)
        return random.standard_normal((TABLES, HASHES, size + 1)), random.uniform(0, 1, (TABLES, HASHES))

    projections = {size: draw(size) for size in longest}
    mixers = np.random.default_rng(seed).integers(1, 1 << 62, (HASHES,), dtype=np.int64) | 1

    def places(points: np.ndarray, table: int) -> np.ndarray:
        lines, shifts = projections[points.shape[1] - 1]
        return points @ lines[table].T / WIDTH + shifts[table]

    def bucket(intervals: np.ndarray) -> np.ndarray:
        return (intervals.astype(np.int64) * mixers).sum(axis=-1)

    def by_length(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
        for batch in batches:
            yield from batch.groupby(batch["vector"].map(len))

    # Every length has tables of its own: number ``size * TABLES + t``.
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, batch in by_length(batches):
            points = matrix(batch["vector"]) / longest[size]
            rest = np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1, keepdims=True)))
            for t in range(TABLES):
                yield batch.assign(tab=size * TABLES + t, bucket=bucket(np.floor(places(np.hstack([points, rest]), t))))

    def probe(batches: Iterator[pd.DataFrame], count: int) -> Iterator[pd.DataFrame]:
        """Each query with the list of buckets it visits, one row per table."""
        for size, whole in by_length(batches):
            for first in range(0, len(whole), PROBE_ROWS):
                batch = whole.iloc[first : first + PROBE_ROWS]
                points = matrix(batch["vector"])
                points = np.hstack([points / np.linalg.norm(points, axis=1, keepdims=True), np.zeros((len(points), 1))])
                for t in range(TABLES):
                    at = places(points, t)
                    own = np.floor(at)
                    visits = []
                    for start, offsets in zip(own, at - own):
                        sets = perturbations(offsets, count)
                        step = np.zeros((len(sets), HASHES))
                        for row, steps in enumerate(sets):
                            for s in steps:
                                step[row, s % HASHES] += 1 if s >= HASHES else -1
                        visits.append(np.unique(bucket(start + step)))
                    yield batch.assign(tab=size * TABLES + t, buckets=visits)

    schema = "id long, vector array<double>, tab int, bucket long"
    indexed = stored(data.mapInPandas(index, schema), "vector-index")
    # Full buckets are split, and their visitors go to every split.
    splits = indexed.groupBy("tab", "bucket").agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("splits"))
    cells = 1 + rows * TABLES // BLOCK_ROWS
    split_rows = indexed.join(splits, ["tab", "bucket"]).withColumn("split", F.pmod(F.xxhash64("id"), F.col("splits")).cast("int"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best rows of every visitor. A split's own rows come first, then its visitors in any number."""
        place, ids, points = None, [], []
        found, size = [], 0
        for batch in batches:
            keys = batch[["tab", "bucket", "split", "visitor"]].to_numpy(dtype=np.int64)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
            names, vectors_here = batch["id"].to_numpy(), batch["vector"].to_numpy()
            for a, b in zip(starts, np.r_[starts[1:], len(keys)].astype(int)):
                here = tuple(keys[a, :3])
                if not keys[a, 3]:
                    if here != place:
                        place, ids, points = here, [], []
                    ids.append(names[a:b])
                    points.append(np.stack(vectors_here[a:b]))
                elif here == place:
                    if len(ids) > 1:
                        ids, points = [np.concatenate(ids)], [np.concatenate(points)]
                    found.append(best(names[a:b], np.stack(vectors_here[a:b]), ids[0], points[0], k))
                    size += len(found[-1][0])
                    if size > FOUND_ROWS:
                        merged = merge(found)
                        found, size = [tuple(merged[c].to_numpy() for c in merged)], len(merged)
                        if size > FOUND_ROWS // 2:
                            yield merged
                            found, size = [], 0
        if found:
            yield merge(found)

    def merge(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        out = pd.DataFrame(dict(zip(["query_id", "id", "score"], map(np.concatenate, zip(*found))))).drop_duplicates()
        return out.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k)

    split = ["tab", "bucket", "split"]
    held = split_rows.select(*split, F.lit(0).alias("visitor"), "id", "vector")

    def visit(visitors: DataFrame) -> DataFrame:
        """The ``k`` best rows that each visitor finds in its buckets."""
        each = F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split")
        visitors = visitors.select("tab", "bucket", each, F.lit(1).alias("visitor"), "id", "vector")
        sides = held.union(visitors).repartition(cells, *split).sortWithinPartitions(*split, "visitor")
        return stored(ranked(sides.mapInPandas(solve, "query_id long, id long, score double"), k), "vector-neighbours")

    asked = clean(queries).where(F.size("vector").isin(list(longest)))
    results = []
    for count in (probes, MORE * probes, None):
        if count:
            probed = asked.mapInPandas(partial(probe, count=count), "id long, vector array<double>, tab int, buckets array<long>")
            visits = probed.select("id", "vector", "tab", F.explode("buckets").alias("bucket"))
            buckets = visits.join(splits.toDF(*splits.columns), ["tab", "bucket"])
        else:
            # All buckets of one table hold every vector once.
            buckets = asked.join(splits.toDF(*splits.columns), F.col("tab") == F.size("vector") * TABLES)
        found = visit(buckets)
        full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
        results.append(found if count is None else found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi"))
        asked = asked.join(full, "id", "left_anti")
        if asked.isEmpty():
            break
    return reduce(DataFrame.union, [r.select("query_id", "rank", "id", "score") for r in results])
