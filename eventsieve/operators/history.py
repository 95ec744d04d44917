"""The versioned aggregate table: snapshots, ancestry, time travel and table checks.

The table is append-only. Each row carries the ``commit_id`` of the snapshot
that added it; a snapshot lists its ``parent_id``. The table as of snapshot S
is the rows whose commit is S or an ancestor of S; rows of unlisted commits
(uncommitted writes) never count.

Ancestry is walked by pointer doubling: after k rounds every snapshot knows
its 2^k-th ancestor, so a chain of n snapshots needs about log2(n) joins of
the snapshot table with itself, never a driver-side walk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventsieve.session import cut_lineage
from eventsieve.settings import MAX_SNAPSHOT_AGE_HOURS, MAX_TABLE_ROWS, WINDOW_MS

TABLE_COLUMNS = [
    "window_start",
    "window_end",
    "event_type",
    "country_code",
    "event_count",
    "unique_users",
    "processed_at",
    "event_date",
    "commit_id",
]


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def newest_first() -> list[Column]:
    """Snapshot order, newest first: larger timestamp_ms, then larger id."""
    return [F.desc("timestamp_ms"), F.desc("snapshot_id")]


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot as one row; one row of nulls when there is none."""
    best = snapshots.agg(F.max_by(F.struct("*"), F.struct("timestamp_ms", "snapshot_id")).alias("s"))
    return best.select("s.*")


def parent_links(snapshots: DataFrame) -> DataFrame:
    """``(node, up)`` for every snapshot; ``up`` is null when the parent is null or unlisted."""
    listed = snapshots.select(F.col("snapshot_id").alias("up"))
    return (
        snapshots.select(F.col("snapshot_id").alias("node"), F.col("parent_id").alias("up"))
        .join(listed, "up", "left_semi")
        .unionByName(
            snapshots.select(F.col("snapshot_id").alias("node"), F.col("parent_id").alias("up")).join(
                listed, "up", "left_anti"
            ).select("node", F.lit(None).cast("bigint").alias("up"))
        )
    )


class Ancestry:
    """Pointer-doubling levels of a snapshot table, built once and reused for any start.

    ``levels[k]`` maps every snapshot to its 2^k-th ancestor (null past the
    root). No chain is longer than the table, so log2(n) levels reach every
    root, with one small job each.
    """

    def __init__(self, snapshots: DataFrame):
        self.snapshots = snapshots
        self.size = snapshots.count()
        links = _cut(parent_links(snapshots))
        self.levels = [links]
        for _ in range(self.size.bit_length()):
            last = self.levels[-1]
            ahead = last.select(F.col("node").alias("_n"), F.col("up").alias("_up"))
            self.levels.append(
                _cut(last.join(ahead, F.col("up") == F.col("_n"), "left").select("node", F.col("_up").alias("up")))
            )

    def of(self, start: DataFrame) -> DataFrame:
        """``(snapshot_id, depth)`` of every snapshot on each start's chain (start at depth 0).

        A cycle stops at the first repeated snapshot: the smallest depth is kept.
        """
        listed = self.snapshots.select(F.col("snapshot_id").alias("node"))
        reached = start.select(F.col("snapshot_id").alias("node")).join(listed, "node", "left_semi").select(
            "node", F.lit(0).cast("bigint").alias("depth")
        )
        # Level k moves every reached snapshot 2^k steps up; applying the
        # levels from the largest down reaches every depth below 2^(k+1),
        # each depth exactly once (its binary digits), so no round needs to
        # deduplicate; a cycle shows one snapshot at several depths, and the
        # smallest is kept at the end. Each round reads ``reached`` once.
        for k in reversed(range(len(self.levels))):
            jump = self.levels[k]
            pairs = reached.join(jump, "node", "left").select(
                F.explode(
                    F.array(
                        F.struct(F.col("node").alias("node"), F.col("depth").alias("depth")),
                        F.struct(F.col("up").alias("node"), (F.col("depth") + (1 << k)).alias("depth")),
                    )
                ).alias("s")
            )
            reached = pairs.where(F.col("s.node").isNotNull()).select("s.node", "s.depth")
        reached = reached.groupBy("node").agg(F.min("depth").alias("depth"))
        return reached.select(F.col("node").alias("snapshot_id"), "depth")


def ancestry(snapshots: DataFrame, start: DataFrame) -> DataFrame:
    """Snapshots on the chain of each start snapshot, with their depth (0 for the start)."""
    return Ancestry(snapshots).of(start)


def chain_of_latest(snapshots: DataFrame) -> DataFrame:
    return ancestry(snapshots, latest_snapshot(snapshots).select("snapshot_id"))


def table_as_of(rows: DataFrame, chain: DataFrame) -> DataFrame:
    """Rows whose commit is on ``chain`` (a small table, joined as a semi join)."""
    return rows.join(chain.select(F.col("snapshot_id").alias("commit_id")), "commit_id", "left_semi")


def current_table(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The table as of the latest snapshot; repeats kept, nothing cleaned."""
    return table_as_of(rows, chain_of_latest(snapshots)).select(*TABLE_COLUMNS)


def current_table_with(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The current table keeping any columns added to the table over time."""
    return table_as_of(rows, chain_of_latest(snapshots)).select(
        *TABLE_COLUMNS, *[c for c in rows.columns if c not in TABLE_COLUMNS]
    )


def time_travel(rows: DataFrame, snapshots: DataFrame, snapshot_id: int) -> DataFrame:
    """The table as of ``snapshot_id``; an unlisted id gives no rows."""
    start = snapshots.sparkSession.createDataFrame([(snapshot_id,)], "snapshot_id bigint")
    return table_as_of(rows, ancestry(snapshots, start)).select(*TABLE_COLUMNS)


def row_count(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("row_count"))


def top_event_types(table: DataFrame, k: int = 5) -> DataFrame:
    """Top k event types by summed event_count (null types skipped, null counts as 0)."""
    totals = (
        table.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.sum(F.coalesce("event_count", F.lit(0))).cast("bigint").alias("total"))
    )
    order = Window.orderBy(F.desc("total"), F.asc("event_type"))
    return (
        totals.orderBy(F.desc("total"), F.asc("event_type"))
        .limit(k)
        .select(F.row_number().over(order).cast("int").alias("rank"), "event_type", "total")
    )


def snapshot_history(snapshots: DataFrame, n: int = 5) -> DataFrame:
    """The n newest snapshots, listed oldest first."""
    newest = snapshots.orderBy(*newest_first()).limit(n)
    return newest.select(
        F.row_number().over(Window.orderBy("timestamp_ms", "snapshot_id")).cast("int").alias("position"),
        "snapshot_id",
        F.timestamp_millis("timestamp_ms").alias("committed_at"),
        F.coalesce("operation", F.lit("?")).alias("operation"),
    )


def summary_count(key: str) -> Column:
    return F.expr(f"try_cast(summary['{key}'] as bigint)")


def latest_snapshot_info(snapshots: DataFrame) -> DataFrame:
    """Id, time, operation, added and total records (missing counts are 0) of the latest snapshot."""
    latest = latest_snapshot(snapshots)
    return latest.select(
        "snapshot_id",
        "timestamp_ms",
        "operation",
        F.when(F.col("snapshot_id").isNotNull(), F.coalesce(summary_count("added-records"), F.lit(0))).alias(
            "added_records"
        ),
        F.when(F.col("snapshot_id").isNotNull(), F.coalesce(summary_count("total-records"), F.lit(0))).alias(
            "total_records"
        ),
    )


def snapshot_row_delta(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Row counts at the latest and previous snapshots; no row with fewer than two snapshots."""
    two = snapshots.orderBy(*newest_first()).limit(2).withColumn(
        "_rank", F.row_number().over(Window.orderBy(*newest_first()))
    )
    two = _cut(two)
    latest = two.where("_rank = 1").select("snapshot_id")
    previous = two.where("_rank = 2").select("snapshot_id")
    chains = Ancestry(snapshots)
    cur = row_count(table_as_of(rows, chains.of(latest))).select(F.col("row_count").alias("current_rows"))
    prev = row_count(table_as_of(rows, chains.of(previous))).select(F.col("row_count").alias("previous_rows"))
    ids = two.groupBy().agg(
        F.max(F.when(F.col("_rank") == 1, F.col("snapshot_id"))).alias("latest_id"),
        F.max(F.when(F.col("_rank") == 2, F.col("snapshot_id"))).alias("previous_id"),
    )
    return (
        ids.where(F.col("previous_id").isNotNull())
        .crossJoin(cur)
        .crossJoin(prev)
        .select(
            "latest_id",
            "previous_id",
            "current_rows",
            "previous_rows",
            (F.col("current_rows") - F.col("previous_rows")).alias("delta"),
        )
    )


def snapshot_expiry(snapshots: DataFrame, now_ms: int, older_than_days: int = 7) -> DataFrame:
    """Snapshots strictly older than the cutoff, never the latest; nothing is deleted."""
    cutoff = now_ms - older_than_days * 86_400_000
    latest = latest_snapshot(snapshots).select("snapshot_id")
    return (
        snapshots.where(F.col("timestamp_ms") < cutoff)
        .join(latest, "snapshot_id", "left_anti")
        .select("snapshot_id", "timestamp_ms")
    )


def validate_table(table: DataFrame, snapshots: DataFrame, now_ms: int) -> DataFrame:
    """Row count within bounds and the latest snapshot at most two hours old; no snapshot passes."""
    latest = latest_snapshot(snapshots).select("snapshot_id", "timestamp_ms")
    age_hours = (F.lit(now_ms) - F.col("timestamp_ms")) / F.lit(3_600_000.0)
    fail = (F.col("row_count") < 0) | (F.col("row_count") > MAX_TABLE_ROWS) | (
        F.col("snapshot_id").isNotNull() & (age_hours > MAX_SNAPSHOT_AGE_HOURS)
    )
    return (
        row_count(table)
        .crossJoin(latest)
        .select(
            "row_count",
            "snapshot_id",
            F.when(F.coalesce(fail, F.lit(False)), F.lit("fail")).otherwise(F.lit("pass")).alias("status"),
        )
    )


def snapshot_lineage(snapshots: DataFrame) -> DataFrame:
    """Every listed snapshot with its depth on the latest snapshot's chain (null when off it)."""
    chain = chain_of_latest(snapshots)
    links = parent_links(snapshots)
    return (
        snapshots.select("snapshot_id")
        .join(chain, "snapshot_id", "left")
        .join(links.select(F.col("node").alias("snapshot_id"), "up"), "snapshot_id", "left")
        .select(
            "snapshot_id",
            "depth",
            F.col("depth").isNotNull().alias("on_current_chain"),
            (F.col("depth").isNotNull() & F.col("up").isNull()).alias("root"),
        )
    )


def _climb(nodes: DataFrame, merge: Callable[[Column, Column], Column]) -> DataFrame:
    """Merge each node's ``value`` with those of all its ancestors, by pointer doubling.

    Where a chain ends in a cycle, ``up`` is left pointing at a member of the cycle.
    """
    for _ in range(nodes.count().bit_length()):
        ahead = nodes.select(F.col("node").alias("_n"), F.col("up").alias("_up"), F.col("value").alias("_v"))
        merged = F.when(F.col("_n").isNull(), F.col("value")).otherwise(merge(F.col("value"), F.col("_v")))
        nodes = _cut(
            nodes.join(ahead, F.col("up") == F.col("_n"), "left").select("node", F.col("_up").alias("up"), merged.alias("value"))
        )
    return nodes


def chain_totals(snapshots: DataFrame, added: DataFrame) -> DataFrame:
    """Rows visible at every snapshot: the sum of ``added`` over its ancestry, each snapshot once.

    All members of a cycle see the whole cycle; it counts as one root for the chains that lead into it.
    """
    counts = added.select(F.col("commit_id").alias("node"), "n")
    nodes = _cut(parent_links(snapshots).join(counts, "node", "left").select("node", "up", F.coalesce("n", F.lit(0)).alias("value")))
    add = lambda own, other: own + other
    totals = _climb(nodes, add)
    in_cycle = _cut(totals.where("up is not null").select(F.col("up").alias("node")).distinct())
    if in_cycle.take(1):
        members = nodes.join(in_cycle, "node")
        names = _climb(_cut(members.select("node", "up", F.col("node").alias("value"))), F.least)
        named = members.join(names.select("node", F.col("value").alias("cycle")), "node")
        sums = named.groupBy("cycle").agg(F.sum("value").alias("value"))
        roots = named.select("node", "cycle").join(sums, "cycle").select("node", F.lit(None).cast("bigint").alias("up"), "value")
        totals = _climb(_cut(nodes.join(in_cycle, "node", "left_anti").unionByName(roots)), add)
    return totals.select(F.col("node").alias("snapshot_id"), F.col("value").alias("actual_total"))


def snapshot_record_reconciliation(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Recorded vs actual added and total records per snapshot, plus uncommitted rows."""
    added = rows.groupBy("commit_id").agg(F.count(F.lit(1)).alias("n"))
    listed = snapshots.select(F.col("snapshot_id").alias("commit_id"))
    totals = chain_totals(snapshots, added)
    per_snapshot = (
        snapshots.select(
            "snapshot_id",
            summary_count("added-records").alias("recorded_added"),
            summary_count("total-records").alias("recorded_total"),
        )
        .join(added.select(F.col("commit_id").alias("snapshot_id"), F.col("n").alias("actual_added")), "snapshot_id", "left")
        .join(totals, "snapshot_id", "left")
        .withColumn("actual_added", F.coalesce("actual_added", F.lit(0)))
        .select(
            "snapshot_id",
            "recorded_added",
            "actual_added",
            "recorded_total",
            "actual_total",
            (F.col("recorded_added") == F.col("actual_added")).alias("added_ok"),
            (F.col("recorded_total") == F.col("actual_total")).alias("total_ok"),
        )
    )
    unlisted = added.join(listed, "commit_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("actual_added"))
    unlisted_row = unlisted.select(
        F.lit(None).cast("bigint").alias("snapshot_id"),
        F.lit(None).cast("bigint").alias("recorded_added"),
        F.col("actual_added").cast("bigint"),
        F.lit(None).cast("bigint").alias("recorded_total"),
        F.lit(None).cast("bigint").alias("actual_total"),
        F.lit(None).cast("boolean").alias("added_ok"),
        F.lit(None).cast("boolean").alias("total_ok"),
    )
    return per_snapshot.unionByName(unlisted_row)


def table_audit(table: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """One row per current row and broken invariant."""
    start_ms = F.unix_millis(F.col("window_start").cast("timestamp"))
    end_ms = F.unix_millis(F.col("window_end").cast("timestamp"))
    key = Window.partitionBy(
        F.col("window_start"), F.col("event_type"), F.col("country_code")
    )
    checks = [
        F.when(~F.coalesce(end_ms - start_ms == window_ms, F.lit(False)), F.lit("window_length")),
        F.when(~F.coalesce(F.pmod(start_ms, F.lit(window_ms)) == 0, F.lit(False)), F.lit("window_alignment")),
        F.when(~F.coalesce(F.col("event_date") == F.to_date("window_start"), F.lit(False)), F.lit("event_date")),
        F.when(F.coalesce(F.col("unique_users") > F.col("event_count"), F.lit(False)), F.lit("users_exceed_events")),
        F.when(F.col("event_count").isNull(), F.lit("null_count")),
        F.when(F.col("event_type").isNull(), F.lit("null_type")),
        F.when(F.col("_key_rows") > 1, F.lit("repeated_key")),
    ]
    return table.withColumn("_key_rows", F.count(F.lit(1)).over(key)).select(
        "window_start",
        "event_type",
        "country_code",
        "commit_id",
        F.explode(F.array_compact(F.array(*checks))).alias("rule"),
    )


def upsert(current: DataFrame, snapshots: DataFrame, fresh: DataFrame, new_commit: Column) -> DataFrame:
    """Merge fresh window rows into the current table, one row per (window_start, event_type, country_code).

    Repeated current keys keep the row of the newest snapshot (then larger
    event_count, then larger unique_users); keys are compared with nulls
    equal. A fresh row replaces its key's values and takes ``new_commit``;
    other keys keep their commit ids.
    """
    commit_time = snapshots.select(F.col("snapshot_id").alias("commit_id"), F.col("timestamp_ms").alias("_ts"))
    ranked = current.join(commit_time, "commit_id", "left").withColumn(
        "_n",
        F.row_number().over(
            Window.partitionBy("window_start", "event_type", "country_code").orderBy(
                F.desc_nulls_last("_ts"), F.desc_nulls_last("event_count"), F.desc_nulls_last("unique_users")
            )
        ),
    )
    kept = ranked.where(F.col("_n") == 1).select(*TABLE_COLUMNS).alias("o")
    new = fresh.select(*[c for c in TABLE_COLUMNS if c != "commit_id"]).alias("n")
    on = (
        F.col("o.window_start").eqNullSafe(F.col("n.window_start"))
        & F.col("o.event_type").eqNullSafe(F.col("n.event_type"))
        & F.col("o.country_code").eqNullSafe(F.col("n.country_code"))
    )
    matched = F.col("n.window_start").isNotNull()
    merged = kept.join(new, on, "full_outer").select(
        *[
            F.when(matched, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
            for c in TABLE_COLUMNS
            if c != "commit_id"
        ],
        F.when(matched, new_commit).otherwise(F.col("o.commit_id")).alias("commit_id"),
    )
    return merged
