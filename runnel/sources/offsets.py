"""Where a consumer starts reading a partitioned topic.

Partition snapshots record, over time, the oldest retained offset
(``log_start_offset``) and the offset the next record will get
(``end_offset``). The bounds of a partition at time ``t`` are those of its
first snapshot taken at or after ``t``, else of its last snapshot. A
consumer starting at ``t``

* from the earliest offset reads from ``log_start_offset``;
* from the latest offset reads from ``end_offset``;
* from its group's committed offsets reads from the group's latest commit
  at or before ``t`` (ties: larger commit id), else from ``end_offset``,
  and never below ``log_start_offset``.

Partitions the snapshots never saw start at their smallest offset. The
start tables hold one row per topic partition, so broadcasting them is
bounded by the partition count.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
START_MODES = ("earliest", "latest", "committed")


def utc_instant(t: str | _dt.datetime | Column) -> Column:
    """A point in time as a timestamp column; strings and naive datetimes are UTC.

    Parsing happens in Python with an explicit zone, so the result does not
    depend on the session time zone.
    """
    if isinstance(t, Column):
        return t
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    return F.lit(t)


_ts = utc_instant


def bounds_at(snapshots: DataFrame, t: str | _dt.datetime | Column) -> DataFrame:
    """Per topic partition: ``log_start_offset``, ``end_offset`` at time ``t``."""
    t = _ts(t)
    bound = F.struct("log_start_offset", "end_offset")
    order = F.struct("snapshot_ts", "snapshot_id")
    after = F.min_by(bound, F.when(F.col("snapshot_ts") >= t, order))
    last = F.max_by(bound, order)
    return snapshots.groupBy(*PARTITION).agg(F.coalesce(after, last).alias("_b")).select(
        *PARTITION, "_b.log_start_offset", "_b.end_offset"
    )


def bounds_at_times(snapshots: DataFrame, times: DataFrame, time_col: str, id_cols: list[str]) -> DataFrame:
    """Bounds per row of ``times`` (which has ``topic``, ``partition``, ``time_col``).

    Returns ``id_cols + topic, partition, log_start_offset, end_offset``.
    Rows of ``times`` without any snapshot of their partition are dropped.
    Times and snapshots of a partition are read in one ordered scan, where
    a time takes the next snapshot, or the last one if none follows.
    """
    ids = F.struct(*id_cols)
    asked = times.select(*PARTITION, F.col(time_col).alias("_t"), ids.alias("_ids"))
    taken = snapshots.select(
        *PARTITION, F.col("snapshot_ts").alias("_t"), "snapshot_id", F.struct("log_start_offset", "end_offset").alias("_b")
    )
    in_time = Window.partitionBy(*PARTITION).orderBy(F.asc_nulls_last("_t"), F.asc_nulls_first("snapshot_id"))
    following = F.first("_b", ignorenulls=True).over(in_time.rowsBetween(0, Window.unboundedFollowing))
    earlier = F.last("_b", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    both = asked.unionByName(taken, allowMissingColumns=True).withColumn("_at", F.coalesce(following, earlier))
    return both.where("_ids IS NOT NULL AND _at IS NOT NULL").select("_ids.*", *PARTITION, "_at.*")


def last_bounds(snapshots: DataFrame) -> DataFrame:
    """Bounds of each partition's last snapshot."""
    last = F.max_by(F.struct("log_start_offset", "end_offset"), F.struct("snapshot_ts", "snapshot_id"))
    return snapshots.groupBy(*PARTITION).agg(last.alias("_b")).select(
        *PARTITION, "_b.log_start_offset", "_b.end_offset"
    )


def latest_commits(commits: DataFrame, group_cols: Iterable[str] = ("group_id", "topic", "partition")) -> DataFrame:
    """The latest commit per group and partition: largest commit_ts, then commit_id.

    Returns ``group_cols`` plus ``committed_offset, commit_ts, commit_id,
    metadata``. Aggregation is partial (map-side), so hot groups are cheap.
    """
    latest = F.max_by(
        F.struct("committed_offset", "commit_ts", "commit_id", "metadata"),
        F.struct("commit_ts", "commit_id"),
    )
    return commits.groupBy(*group_cols).agg(latest.alias("_c")).select(
        *group_cols, "_c.committed_offset", "_c.commit_ts", "_c.commit_id", "_c.metadata"
    )


def committed_at(commits: DataFrame, group_id: str, t: str | _dt.datetime | Column) -> DataFrame:
    """Per partition, ``committed_offset`` of ``group_id``'s latest commit at or before ``t``."""
    t = _ts(t)
    mine = commits.filter((F.col("group_id") == F.lit(group_id)) & (F.col("commit_ts") <= t))
    return latest_commits(mine, PARTITION).select(*PARTITION, "committed_offset")


def start_offsets(
    snapshots: DataFrame,
    topics: Iterable[str],
    mode: str,
    t: str | _dt.datetime | Column,
    commits: DataFrame | None = None,
    group_id: str | None = None,
) -> DataFrame:
    """Start offset per partition of ``topics`` for a consumer started at ``t``.

    Returns ``topic, partition, start_offset``. Partitions absent from the
    result start at their smallest offset.
    """
    if mode not in START_MODES:
        raise ValueError(f"unknown start mode {mode!r}; expected one of {START_MODES}")
    topics = list(topics)
    b = bounds_at(snapshots.filter(F.col("topic").isin(topics)), t)
    if mode == "earliest":
        return b.select(*PARTITION, F.col("log_start_offset").alias("start_offset"))
    if mode == "latest":
        return b.select(*PARTITION, F.col("end_offset").alias("start_offset"))
    if commits is None or group_id is None:
        raise ValueError("committed start needs commits and a group id")
    c = committed_at(commits.filter(F.col("topic").isin(topics)), group_id, t)
    start = F.greatest(
        F.coalesce(F.col("committed_offset"), F.col("end_offset")),
        F.coalesce(F.col("log_start_offset"), F.col("committed_offset")),
    )
    return b.join(c, PARTITION, "full").select(*PARTITION, start.alias("start_offset"))


def read_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset.

    ``starts`` has one row per topic partition, so it is broadcast; records
    of partitions without a start are all kept.
    """
    s = F.broadcast(starts.select(*PARTITION, "start_offset"))
    kept = records.join(s, PARTITION, "left").filter(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    )
    return kept.drop("start_offset")
