"""Product quantization whose Lloyd rounds run on cover trees.

Vectors become integers and are cut into equal parts; every part position has a
codebook of its own, improved by Lloyd rounds.

1. Each partition builds, once, a cover tree of every part position for blocks of
   its vectors, and stores them. A level halves the radius of the level above: a
   node's points lie within that radius of its centre, and centres of one parent lie
   farther apart. A node's points are one range of its block's order, so cumulative
   sums along that order give the sum of any subtree.
2. A round walks the trees with the current codebooks. If the nearest entry is
   nearer to a node's centre than any other by more than twice the node's radius,
   the triangle inequality gives the whole subtree to it. Other nodes descend, down
   to exact integer comparisons of points.
3. Sums and counts per entry, a fixed number of rows, are added up by Spark.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.llm.corpus import stored
from eventsieve.llm.vectors import usable

#: Vectors that share one set of trees.
BLOCK = 4096
#: A node with this many points or fewer has no children.
LEAF = 4
#: Larger components, in whole steps of the scale, are cut to this, so that squares fit 64 bits.
LARGEST = 1 << 26
#: Nodes compared with their codebook at a time.
STEP = 16_384


@dataclass
class Forest:
    """The trees of one block. Nodes lie level by level; a node's children follow each other."""

    points: np.ndarray  # (parts, vectors, width), each part in its tree's order
    order: np.ndarray  # (parts, vectors): row of the block at each place
    part: np.ndarray
    low: np.ndarray  # first place of the node's points; the first point is its centre
    high: np.ndarray
    radius: np.ndarray
    child: np.ndarray  # first child, and one past the last
    child_end: np.ndarray

    def pack(self) -> bytes:
        file = io.BytesIO()
        small = {name: a.astype(np.int32) if a.dtype == np.int64 else a for name, a in vars(self).items()}
        np.savez_compressed(file, **small)
        return file.getvalue()

    @staticmethod
    def unpack(data: bytes) -> Forest:
        with np.load(io.BytesIO(data)) as arrays:
            return Forest(**{name: a.astype(np.int64) if a.dtype == np.int32 else a for name, a in arrays.items()})


def plant(vectors: np.ndarray) -> Forest:
    """Cover trees of a block: (vectors, parts, width) integers, one tree per part."""
    count, parts, width = vectors.shape
    points = vectors.transpose(1, 0, 2).reshape(parts * count, width)
    order = np.arange(parts * count)
    low = np.arange(parts) * count  # nodes of the current level, as ranges of ``order``
    high = low + count
    reach = np.full(parts, np.inf)
    levels: list[list[np.ndarray]] = []
    seen = 0
    while len(low):
        node = np.repeat(np.arange(len(low)), high - low)
        place = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
        away = np.sqrt(((points[order[place]] - points[order[low]][node]) ** 2).sum(axis=1))
        radius = np.maximum.reduceat(away, np.r_[0, np.cumsum(high - low)[:-1]])
        reach = np.where(np.isinf(reach), radius, reach) / 2
        splits = (high - low > LEAF) & (radius > 0)

        # Each turn, the first free point of every node becomes a centre and takes the free points within reach.
        centre = np.full(len(place), -1)
        free = np.flatnonzero(splits[node])
        turn = 0
        while len(free):
            first = np.r_[True, node[free][1:] != node[free][:-1]]
            of = np.cumsum(first) - 1
            mine = points[order[place[free]]]
            near = ((mine - mine[first][of]) ** 2).sum(axis=1) <= (reach**2)[node[free]]
            centre[free[near]] = turn
            free = free[~near]
            turn += 1
        inside = np.flatnonzero(splits[node])
        by_child = inside[np.lexsort((centre[inside], node[inside]))]
        order[place[inside]] = order[place[by_child]]
        owner, child = node[by_child], centre[by_child]
        starts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (child[1:] != child[:-1])][: len(owner)])
        children = np.bincount(owner[starts], minlength=len(low))
        ends = seen + len(low) + np.cumsum(children)
        levels.append([low // count, low, high, radius, ends - children, ends])
        seen += len(low)
        new_low = place[inside][starts]
        sizes = np.diff(np.r_[starts, len(owner)])
        low, high, reach = new_low, new_low + sizes, reach[owner[starts]]
    part, low, high, radius, child, child_end = map(np.concatenate, zip(*levels))
    places = order.reshape(parts, count) - np.arange(parts)[:, None] * count
    return Forest(points[order].reshape(parts, count, width), places, part, low, high, radius, child, child_end)


def assign(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of places, one after another, with the entry of ``books`` nearest to all their points: (low, high, entry)."""
    flat = forest.points.reshape(-1, forest.points.shape[2])
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def compare(places: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point, ties to the first, and by how much it is nearer than any other."""
        entry, lead = np.empty(len(places), np.int64), np.empty(len(places))
        for at in range(0, len(places), STEP):
            some = slice(at, at + STEP)
            squares = sum((flat[places[some], d, None] - books[part[some], :, d]) ** 2 for d in range(books.shape[2]))
            entry[some] = squares.argmin(axis=1)
            two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2]) if squares.shape[1] > 1 else np.array([[0, np.inf]])
            lead[some] = two[:, 1] - two[:, 0]
        return entry, lead

    nodes = np.flatnonzero(forest.low % forest.points.shape[1] == 0)[: len(forest.points)]
    while len(nodes):
        low, high, radius = forest.low[nodes], forest.high[nodes], forest.radius[nodes]
        entry, lead = compare(low, forest.part[nodes])
        sure = (radius == 0) | (lead > 2 * radius * (1 + 1e-9) + 1e-6)
        found.append((low[sure], high[sure], entry[sure]))
        first, last = forest.child[nodes], forest.child_end[nodes]
        leaf = ~sure & (first == last)
        places = _ranges(low[leaf], high[leaf])
        found.append((places, places + 1, compare(places, places // forest.points.shape[1])[0]))
        nodes = _ranges(first[~sure], last[~sure])
    low, high, entry = map(np.concatenate, zip(*found))
    by_place = np.argsort(low)
    return low[by_place], high[by_place], entry[by_place]


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges."""
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


def totals(forest: Forest, books: np.ndarray) -> np.ndarray:
    """(parts, entries, width + 1): component sums and number of the points given to every entry."""
    parts, count, width = forest.points.shape
    low, high, entry = assign(forest, books)
    running = np.zeros((parts * count + 1, width), dtype=np.int64)
    np.cumsum(forest.points.reshape(-1, width), axis=0, out=running[1:], dtype=np.int64)
    out = np.zeros((parts, books.shape[1], width + 1), dtype=np.int64)
    np.add.at(out, (low // count, entry), np.c_[running[high] - running[low], high - low])
    return out


def codes(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry of every part of every vector (vectors, parts), and the squared distances summed over parts."""
    parts, count, width = forest.points.shape
    low, high, entry = assign(forest, books)
    chosen = np.repeat(entry, high - low).reshape(parts, count)
    squares = ((forest.points - books[np.arange(parts)[:, None], chosen]) ** 2).sum(axis=2)
    code, error = np.empty((count, parts), np.uint8), np.zeros(count, np.int64)
    for p in range(parts):
        code[forest.order[p], p] = chosen[p]
        error[forest.order[p]] += squares[p]
    return code, error


def whole_parts(vectors: np.ndarray, parts: int, scale: float) -> np.ndarray:
    """Vectors in whole steps of 1/scale, cut into parts; zeros fill up the last part."""
    steps = np.clip(np.floor(vectors.astype(float) * scale), -LARGEST, LARGEST).astype(np.int64)
    steps = np.pad(steps, ((0, 0), (0, -steps.shape[1] % parts)))
    return steps.reshape(len(steps), parts, -1)


def quantize(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts, entries, width) they refer to.

    The first result has the columns of ``vectors`` but for the vector, ``code`` (one
    byte per part) and ``error`` (squared distance to the coded vector, in steps of
    1/scale). Codebooks start as the parts of the vectors with the smallest ids, equal
    ids by their components, null ids last; entries that no part is nearest to stay.

    Null vectors and those with null or non-finite components take no part, nor do
    vectors of another length than most (the longer at a tie). Repeated rows count
    each. An empty table gives no rows and no codebook entries. ``entries`` is 256 at most.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte: 1 to 256 entries")
    kept = vectors.where(usable(F.col(vector_col)))
    length = F.size(vector_col)
    common = kept.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kept = kept.where(length == (common["length"] if common else 0))
    firsts = kept.select(vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).collect()
    others = [f for f in vectors.schema if f.name != vector_col]
    result = T.StructType([*others, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not firsts:
        return vectors.sparkSession.createDataFrame([], result), np.zeros((parts, 0, 0), np.int64)
    books = whole_parts(np.array([row[0] for row in firsts]), parts, scale).transpose(1, 0, 2)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                values = block["vector"].flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1)
                rows = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block["row"])
                trees = pa.array([plant(whole_parts(values, parts, scale)).pack()], pa.binary())
                yield pa.RecordBatch.from_arrays([rows, trees], ["rows", "trees"])

    row = F.struct(*[F.col(f"`{f.name}`") for f in others])
    inputs = kept.select(row.alias("row"), F.col(vector_col).alias("vector"))
    blocks = T.StructType(
        [T.StructField("rows", T.ArrayType(inputs.schema["row"].dataType)), T.StructField("trees", T.BinaryType())]
    )
    forests = stored(inputs.mapInArrow(grow, blocks), "cover-trees")

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
            for batch in batches:
                for trees in batch["trees"]:
                    total += totals(Forest.unpack(trees.as_py()), books)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "total"])

        sums = forests.select("trees").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        for slot in sums.collect():  # one row per entry and component
            total.flat[slot["slot"]] = slot["total"]
        used = total[:, :, -1:]
        books = np.where(used > 0, total[:, :, :-1] // np.maximum(used, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch["rows"], batch["trees"]):
                code, error = codes(Forest.unpack(trees.as_py()), books)
                columns = [pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), *columns], result.names)

    return forests.mapInArrow(encode, result), books
