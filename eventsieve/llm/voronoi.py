"""Exact top-k search by a Voronoi join.

Data vectors belong to the cell of their nearest pivot, queries to the group of
their nearest centre. A summary of every cell (its radii, and how near its
innermost vectors are to the pivot) bounds how far the k-th neighbour of any query
in a group can be. By the triangle inequality, a group then needs only the
vectors of a cell within a ring around its pivot; those are sent to it, in blocks,
and every block is searched exactly.

Inner products become distances as follows: a data vector gets one more component
that brings it to the longest vector's length, a query is stretched to that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.corpus import stored
from eventsieve.llm.vectors import BLOCK_ROWS, best, matrix, ranked, usable

PIVOTS = 64
#: Queries of one group, about; there are at least MIN_GROUPS groups.
GROUP_QUERIES = 2000
MIN_GROUPS = 4


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` largest integer inner products, itself left out.

    Components are taken as ``floor(scale * x)``. Null and empty vectors, those
    with null or non-finite components take no part. Vectors are compared with those
    of their own length. Equal scores go to smaller ids; rows that repeat an id count once.
    Fewer candidates than ``k`` are all returned; empty tables give no rows.
    """

    def whole_numbers(df: DataFrame) -> DataFrame:
        numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
        rows = df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
        return rows.select(F.col(id_col).alias("id"), numbers.alias("vector"))

    data, asked = whole_numbers(vectors), whole_numbers(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    size = F.size("vector")
    asked_sizes = {r["size"]: r["count"] for r in asked.groupBy(size.alias("size")).count().collect()}
    found = [
        search_length(data.where(size == n), asked.where(size == n), k, n, rows, max(longest, 1.0), asked_sizes[n])
        for n, rows, longest in data.groupBy(size).agg(F.count("*"), F.sqrt(F.max(square))).collect()
        if n in asked_sizes
    ]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    return ranked(reduce(DataFrame.union, found), k)


def search_length(
    data: DataFrame, asked: DataFrame, k: int, size: int, rows: int, longest: float, query_count: int
) -> DataFrame:
    """(query_id, id, score): at least the ``k`` best of each query, among ``rows`` vectors of ``size`` components."""
    spark = data.sparkSession

    def lifted(points: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, longest**2 - (points.astype(float) ** 2).sum(axis=1, keepdims=True)))
        return np.hstack([points, rest])

    def stretched(points: np.ndarray) -> np.ndarray:
        norm = np.maximum(np.linalg.norm(points.astype(float), axis=1, keepdims=True), 1e-9)
        return np.hstack([points * (longest / norm), np.zeros((len(points), 1))])

    def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
        at = squares.argmin(axis=1)
        return at, np.linalg.norm(points - centres[at], axis=1)

    def draw(df: DataFrame, count: int) -> np.ndarray:
        rows = df.orderBy(F.xxhash64("id"), "id").limit(count).collect()
        return np.array([r["vector"] for r in rows], dtype=float).reshape(len(rows), size)

    pivots = lifted(draw(data, PIVOTS))
    centres = stretched(draw(asked, max(MIN_GROUPS, query_count // GROUP_QUERIES)))

    def place(points_of, targets: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    at, distance = nearest(points_of(matrix(batch["vector"])), targets)
                    yield batch.assign(cell=at, distance=distance)

        return run

    schema = "id long, vector array<long>, cell int, distance double"
    data = stored(data.mapInPandas(place(lifted, pivots), schema), "voronoi-cells")
    asked = stored(asked.mapInPandas(place(stretched, centres), schema), "voronoi-queries")

    # Summaries: one row per group, and k + 1 distances per cell (a query may be one of them).
    reach = np.zeros(len(centres))
    for r in asked.groupBy("cell").agg(F.max("distance").alias("far")).collect():
        reach[r["cell"]] = r["far"]
    order = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "id"))
    inner = data.dropDuplicates(["id"]).select("cell", "distance", order.alias("n")).where(F.col("n") <= k + 1).collect()
    between = np.linalg.norm(centres[:, None] - pivots[None], axis=2)
    needed = []
    for group in range(len(centres)):
        bounds = sorted(reach[group] + between[group, r["cell"]] + r["distance"] for r in inner)
        kth = bounds[k] if len(bounds) > k else np.inf
        slack = 1e-6 * longest
        for cell in range(len(pivots)):
            low = between[group, cell] - reach[group] - kth - slack
            high = between[group, cell] + reach[group] + kth + slack
            needed.append((group, cell, float(low), float(high)))
    rings = spark.createDataFrame(needed, "group int, of_cell int, low double, high double")

    blocks = 1 + rows // BLOCK_ROWS
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    sent = data.join(F.broadcast(rings), (F.col("cell") == F.col("of_cell")) & F.col("distance").between(F.col("low"), F.col("high")))
    sent = sent.select("group", block, "id", "vector")
    askers = asked.select(
        F.col("cell").alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector"
    )

    def solve(asked_here: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked_here) or not len(held):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        held = held.drop_duplicates("id")
        found = best(asked_here["id"].to_numpy(), matrix(asked_here["vector"]), held["id"].to_numpy(), matrix(held["vector"]), k)
        return pd.DataFrame(dict(zip(["query_id", "id", "score"], found)))

    return (
        askers.groupBy("group", "block")
        .cogroup(sent.groupBy("group", "block"))
        .applyInPandas(solve, "query_id long, id long, score long")
    )

