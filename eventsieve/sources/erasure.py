"""Erasure of users from stored, partitioned event tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.columns import ascii_lower
from eventsieve.session import cut_lineage
from eventsieve.sources.sinks import overwrite_partitions, with_required_columns

ERASURE_COUNTS = ["removed", "kept", "unreadable"]


def erase_users(
    stored: DataFrame, path: str, partition_by: Sequence[str], user: Column, users: Sequence[str], unreadable: Column | None = None
) -> DataFrame:
    """Remove the entries of ``users`` from the table at ``path``, which ``stored`` reads.

    ``user`` is an entry's user as text; outer spaces and the case of A-Z don't count,
    and null is nobody. Only partitions with such entries are written anew; each is
    exchanged when its new files are complete, so an erasure that broke off can be run
    again. Returns ``removed``, ``kept`` and ``unreadable`` entries per partition, as
    counted before.
    """
    wanted = sorted({u.strip(" ").encode().lower().decode() for u in users})
    erased = F.coalesce(ascii_lower(F.trim(user)).isin(wanted), F.lit(False))
    counts = cut_lineage(
        stored.select(*partition_by, erased.alias("erased"), (F.lit(False) if unreadable is None else unreadable).alias("unreadable"))
        .groupBy(*partition_by)
        .agg(
            F.count_if("erased").alias("removed"),
            F.count_if(~F.col("erased")).alias("kept"),
            F.count_if("unreadable").alias("unreadable"),
        )
    )
    # One row per partition of the table, however many entries it has.
    changed = F.broadcast(counts.where("removed > 0 and kept > 0").select(*partition_by))
    left = stored.where(~erased).join(changed, list(partition_by), "left_semi")
    overwrite_partitions(with_required_columns(left), path, *partition_by)
    nothing = stored.drop(*partition_by).limit(0)
    for row in counts.where("removed > 0 and kept = 0").select(*partition_by).collect():
        nothing.write.mode("overwrite").parquet("/".join([path, *(f"{name}={row[name]}" for name in partition_by)]))
    return counts
