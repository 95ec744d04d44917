"""Order-dependent helpers that stay parallel when one group holds much of the data.

A window partitioned by a log partition (or ordered over the whole table)
sends that whole group to one task. These helpers split a group into blocks
of consecutive order values, work inside blocks, and carry what crosses block
boundaries through a table with one row per block (small next to the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BLOCK = 1 << 20


def number_in_group(df: DataFrame, group: str, order: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``rank0``: the 0-based position of each row within ``group`` by a unique integer ``order``.

    Rows are numbered inside blocks of ``block`` consecutive ``order`` values
    (so no task holds more than one block per group), then shifted by the row
    count of the group's earlier blocks.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / block))
    within = blocked.withColumn("_pos", F.row_number().over(Window.partitionBy(group, "_block").orderBy(order)) - 1)
    # Block sizes come from the numbered rows, so both sides of the join read
    # the same shuffle and the input is computed once.
    starts = (
        within.groupBy(group, "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            group,
            "_block",
            F.sum("_n")
            .over(Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_start"),
        )
    )
    return (
        within.join(starts, [group, "_block"])
        .withColumn("rank0", (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_pos")).cast("bigint"))
        .drop("_block", "_start", "_pos")
    )


def previous_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    columns: Sequence[str],
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``prev_<c>`` for each of ``columns``: the value on the row just before, by unique ``order``.

    Inside a block the previous row comes from ``lag``; the first row of a
    block takes the last row of the nearest earlier non-empty block.
    """
    group = list(group)
    blocked = df.withColumn("_block", F.floor(F.col(order) / block))
    w = Window.partitionBy(*group, "_block").orderBy(order)
    with_lag = blocked.withColumn("_first", F.row_number().over(w) == 1)
    for c in columns:
        with_lag = with_lag.withColumn(f"prev_{c}", F.lag(c).over(w))
    last_rows = with_lag.groupBy(*group, "_block").agg(
        F.max_by(F.struct(*columns), F.col(order)).alias("_last")
    )
    carried = last_rows.select(
        *group,
        "_block",
        F.lag("_last").over(Window.partitionBy(*group).orderBy("_block")).alias("_carry"),
    )
    out = with_lag.join(carried, [*group, "_block"])
    for c in columns:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop("_block", "_first", "_carry")


def prefix_max_before(df: DataFrame, value: str, order: Sequence[str], block_seconds: int = 60) -> DataFrame:
    """Add ``max_before``: the maximum of ``value`` over rows strictly earlier in the global ``order``.

    ``order`` must be unique per row and start with a timestamp, which splits the
    rows into blocks of ``block_seconds``. Each block scans itself in order, and
    the maxima of all earlier blocks come from a table with one row per block.
    """
    order = list(order)
    ranged = df.withColumn("_range", F.floor(F.unix_micros(order[0]) / (block_seconds * 1_000_000)))
    inside = ranged.withColumn(
        "_inside_max",
        F.max(value).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)),
    )
    # Block maxima come from the scanned rows, so both sides of the join read
    # the same shuffle and the input is computed once.
    earlier = (
        inside.groupBy("_range")
        .agg(F.max(value).alias("_range_max"))
        .select(
            "_range",
            F.max("_range_max")
            .over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_earlier_max"),
        )
    )
    return (
        inside.join(earlier, "_range", "left")
        .withColumn("max_before", F.greatest("_inside_max", "_earlier_max"))
        .drop("_range", "_inside_max", "_earlier_max")
    )
