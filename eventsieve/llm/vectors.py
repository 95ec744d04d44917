"""Vector tables: which vectors take part in a search, and exact top-k within a block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a table that one task compares with its queries at a time.
BLOCK_ROWS = 20_000
#: Rough products that are held at once, and components of the pairs whose exact products are.
BLOCK_PRODUCTS = 1_000_000


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list())


def best(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, inner product) of each query's ``k`` best rows, ties to smaller ids, itself left out.

    A matrix product finds the rows that can be among the best; their products
    are then summed pair by pair, so equal vectors get equal scores wherever they lie.
    Queries are taken in blocks, so that memory doesn't grow with their number.
    """
    step = max(1, BLOCK_PRODUCTS // max(len(ids), 1))
    blocks = [
        _best_of_block(query_ids[a : a + step], queries[a : a + step], ids, vectors, k)
        for a in range(0, max(len(query_ids), 1), step)
    ]
    first, second, third = (np.concatenate(column) for column in zip(*blocks))
    return first, second, third


def _best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rough = queries.astype(float) @ vectors.astype(float).T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        last = -np.partition(-rough, k - 1, axis=1)[:, k - 1 : k]
        slack = 1e-12 * np.linalg.norm(queries.astype(float), axis=1, keepdims=True) * np.linalg.norm(vectors.astype(float), axis=1).max()
        rough[rough < last - slack] = -np.inf
    row, at = np.nonzero(rough > -np.inf)
    step = max(1, BLOCK_PRODUCTS // max(queries.shape[1], 1))
    # Many copies of a vector can be among the best together.
    sums = [(queries[row[a : a + step]] * vectors[at[a : a + step]]).sum(axis=1) for a in range(0, max(len(row), 1), step)]
    exact = np.concatenate(sums)
    order = np.lexsort((ids[at], -exact, row))
    row, at, exact = row[order], at[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = place < k
    return query_ids[row[keep]], ids[at[keep]], exact[keep]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every query_id over all blocks, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
