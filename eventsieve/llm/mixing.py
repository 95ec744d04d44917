"""Mixing sources to target weights by capped water-filling.

``water_fill`` shares a budget of words among sources by weight, clamps every
source at a maximum number of epochs and hands the excess to the others by
weight until no source is above its limit. ``mix_plan`` turns each target into
repetitions: every document is taken ``whole`` times, and a seeded part of the
source once more. That part is the documents whose seeded hash lies below the
source's threshold; the one document on the threshold gives only as many of its
words as the target still lacks. Repeating a job repeats its choice, and a row's
share depends on nothing but its id and the small plan table, so the documents
themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.llm.corpus import releasing, stored, text_bytes

#: Ranges of the seeded hash whose words are counted first; one of them per source is then looked at by document.
HASH_RANGES = 65536


@F.pandas_udf(T.LongType())
@releasing
def count_words(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(lambda text: len(text.split())).astype("int64")


def water_fill(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, max_epochs: float
) -> dict[str | None, float]:
    """Targets that share ``total`` by weight, none above ``max_epochs`` times its source's size."""
    targets: dict[str | None, float] = {}
    free = dict(sizes)
    left = total
    while free:
        weight = sum(weights[s] for s in free)
        share = {s: left * weights[s] / weight if weight else 0.0 for s in free}
        full = [s for s in free if share[s] > max_epochs * free[s]]
        if not full:
            return targets | share
        for s in full:
            targets[s] = float(max_epochs * free.pop(s))
            left -= targets[s]
    return targets


def draw(id_col: str, seed: int) -> Column:
    """A document's seeded place in its source, as an unsigned 63-bit number."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col).cast("string")), 1)


def mix_plan(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], Mapping[str | None, float]],
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and one plan row per source.

    ``weigh`` gets the sources by code point, null last, and returns their
    weights. Sizes count words; null texts have none. Plan columns: ``source``,
    ``source_size``, ``target``, ``whole``, ``edge`` (the threshold hash) and
    ``edge_part`` (the part of the edge document's words taken). Only one row
    per source, which the weights have too, passes through the driver. Rows that
    repeat an id are taken or left together. An empty table gives an empty plan.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            count_words(text_bytes(text_col)).alias("size"),
            draw(id_col, seed).alias("draw"),
        ),
        "document-sizes",
    )
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in rows}
    weights = weigh(sorted(sizes, key=lambda s: (s is None, s or "")))
    targets = water_fill(sizes, weights, share * sum(sizes.values()), max_epochs)
    planned = []
    for source, target in targets.items():
        size = sizes[source]
        whole = int(target // size) if size else 0
        planned.append((source, size, float(target), whole, round(target - whole * size)))
    plan = spark.createDataFrame(
        planned, "source string, source_size long, target double, whole int, extra long"
    )

    width = (1 << 63) // HASH_RANGES
    part = F.floor(F.col("draw") / F.lit(width)).cast("int")
    in_order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    edge_range = (
        ranges.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .join(plan.select(F.col("source").alias("s"), "extra"), F.col("source").eqNullSafe(F.col("s")))
        .where("before <= extra and extra < before + words")
        .select("s", "part", "before", "extra")
    )
    by_draw = Window.partitionBy("s").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        sized.withColumn("p", part)
        .join(edge_range, F.col("source").eqNullSafe(F.col("s")) & (F.col("p") == F.col("part")))
        .groupBy("s", "before", "extra", "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn("start", F.col("before") + F.coalesce(F.sum("words").over(by_draw), F.lit(0)))
        .where("start <= extra and extra < start + words")
        .select("s", F.col("draw").alias("edge"), ((F.col("extra") - F.col("start")) / F.col("words")).alias("edge_part"))
    )
    # A target that takes a source to its last word has no edge document.
    plan = plan.join(edges, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source",
        "source_size",
        "target",
        "whole",
        F.coalesce("edge", F.when(F.col("extra") > 0, F.lit((1 << 63) - 1)).otherwise(F.lit(0))).alias("edge"),
        F.coalesce("edge_part", F.lit(0.0)).alias("edge_part"),
    )
    return sized, stored(plan, "mix-plan")


def extra_words(size: Column, drawn: Column) -> Column:
    """Words taken beyond the whole repetitions, next to the plan columns."""
    return (
        F.when(drawn < F.col("edge"), size)
        .when(drawn == F.col("edge"), F.round(F.col("edge_part") * size))
        .otherwise(F.lit(0))
        .cast("long")
    )


@F.pandas_udf(T.StringType())
def first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
    """The start of each text that holds so many words, with its own white space."""

    def cut(text: bytes, count: int) -> str:
        rest = text.split(None, count)
        tail = rest[count] if len(rest) > count else b""
        return text[: len(text) - len(tail)].rstrip().decode("utf-8", "replace")

    return pd.Series([cut(text, int(count)) for text, count in zip(texts, counts)], dtype=object)


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixture itself: the columns of ``docs``, a row for each repetition taken.

    The edge document of a source comes with its first words only. Documents
    without words are kept once: they cost nothing of any target.
    """
    names = docs.columns
    row = F.struct(*[docs[c] for c in names]).alias("row")
    size = count_words(text_bytes(text_col))
    rows = docs.select(row, docs[source_col].cast("string").alias("from"), draw(id_col, seed).alias("drawn"), size.alias("size"))
    taken = rows.join(plan, F.col("from").eqNullSafe(F.col("source"))).withColumn(
        "extra", extra_words(F.col("size"), F.col("drawn"))
    )
    counts = F.concat(
        F.array_repeat(F.col("size"), F.greatest(F.col("whole"), (F.col("size") == 0).cast("int"))),
        F.when(F.col("extra") > 0, F.array("extra")).otherwise(F.array().cast("array<bigint>")),
    )
    copies = taken.select("row", "size", F.explode(counts).alias("words"))
    whole = F.col("words") == F.col("size")
    text = F.when(whole, F.lit(b"")).otherwise(F.coalesce(F.col(f"row.`{text_col}`").cast("binary"), F.lit(b"")))
    part = first_words(text, F.when(whole, F.lit(0)).otherwise(F.col("words")))
    copies = copies.select("row", whole.alias("whole"), part.alias("part"))
    new = {
        text_col: F.when(F.col("whole"), F.col(f"row.`{text_col}`")).otherwise(F.col("part")),
        "n_chars": F.when(F.col("whole"), F.col("row.n_chars")).otherwise(F.length("part")) if "n_chars" in names else None,
    }
    return copies.select(*[(new[c] if c in new else F.col(f"row.`{c}`")).alias(c) for c in names])
