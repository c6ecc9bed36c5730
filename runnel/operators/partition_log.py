"""Bookkeeping over partitioned topic logs and their consumers.

Offsets grow with append order inside a partition, so ordered scans over a
partition (gaps, running maxima) are cut into offset chunks of
``chunk_offsets`` consecutive offsets: window functions run per
``(topic, partition, chunk)`` and the little that crosses a chunk boundary
comes from a per-chunk summary. A partition holding a third of all records
therefore still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.session import reuse
from runnel.sources.offsets import PARTITION, bounds_at_times, last_bounds
from runnel.sources.topic import RECORD_ID

CHUNK = "_ochunk"
#: Offsets of one partition that share a task. Small enough that a task with several chunks still sorts them in memory.
CHUNK_OFFSETS = 1 << 16


def in_offset_chunks(records: DataFrame, chunk_offsets: int, columns: tuple[str, ...] = ()) -> DataFrame:
    """Record id and ``columns``, hash-partitioned by ``(topic, partition, offset chunk)``; copies are kept."""
    c = records.select(*RECORD_ID, *columns).withColumn(CHUNK, F.floor(F.col("offset") / F.lit(chunk_offsets)))
    return c.repartition(*PARTITION, CHUNK)


def chunked_records(records: DataFrame, chunk_offsets: int, columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records (id and ``columns``) hash-partitioned by ``(topic, partition, offset chunk)``.

    Archive copies are identical, so they are dropped by a distinct inside
    the same exchange that later window functions over offset chunks reuse:
    ordering a partition costs one shuffle.
    """
    return in_offset_chunks(records, chunk_offsets, columns).distinct()


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: stored rows, distinct records, copies, offset span,
    offsets missing inside the span, delete markers and the time span."""
    per_record = records.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("value").isNull().cast("int")).alias("_null"),
        F.min("timestamp").alias("_tmin"),
        F.max("timestamp").alias("_tmax"),
    )
    agg = per_record.groupBy(*PARTITION).agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("_null").cast("long").alias("n_delete_markers"),
        F.min("_tmin").alias("min_timestamp"),
        F.max("_tmax").alias("max_timestamp"),
    )
    return agg.select(
        *PARTITION,
        "n_rows",
        "n_records",
        (F.col("n_rows") - F.col("n_records")).alias("n_copies"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
        "n_delete_markers",
        "min_timestamp",
        "max_timestamp",
    )


def offset_gaps(records: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Every run of missing offsets between consecutive records of a partition.

    Gaps inside a chunk come from ``lag`` within the chunk; gaps across chunk
    boundaries come from the per-chunk minimum and maximum offsets alone.
    """
    d = chunked_records(records, chunk_offsets)
    w = Window.partitionBy(*PARTITION, CHUNK).orderBy("offset")
    inside = d.select(*PARTITION, F.lag("offset").over(w).alias("a"), F.col("offset").alias("b"))
    bounds = d.groupBy(*PARTITION, CHUNK).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wc = Window.partitionBy(*PARTITION).orderBy(CHUNK)
    across = bounds.select(*PARTITION, F.lag("hi").over(wc).alias("a"), F.col("lo").alias("b"))
    pairs = inside.unionByName(across).filter(F.col("a").isNotNull() & (F.col("b") > F.col("a") + 1))
    return pairs.select(
        *PARTITION,
        (F.col("a") + 1).alias("gap_start"),
        (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("n_missing"),
    )


def late_records(records: DataFrame, threshold_seconds: float = 60.0, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Records whose timestamp lags the largest earlier-offset timestamp by more than the threshold.

    ``ahead`` = max timestamp among records of the partition with a lower
    offset, from a running maximum inside the chunk and the maximum of all
    earlier chunks (a per-chunk summary joined on the exchange keys).
    A copy of a record is never ahead of it, so only late rows need to be made distinct.
    """
    d = in_offset_chunks(records, chunk_offsets, ("timestamp",))
    w = Window.partitionBy(*PARTITION, CHUNK).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(F.unix_micros("timestamp")).over(w))
    per_chunk = d.groupBy(*PARTITION, CHUNK).agg(F.max(F.unix_micros("timestamp")).alias("_cmax"))
    wc = Window.partitionBy(*PARTITION).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*PARTITION, CHUNK, F.max("_cmax").over(wc).alias("_carry"))
    d = d.join(carry, [*PARTITION, CHUNK], "left")
    ahead = F.greatest("_local", "_carry")
    lateness_us = ahead - F.unix_micros("timestamp")
    limit_us = int(round(threshold_seconds * 1_000_000))
    return d.filter(lateness_us > F.lit(limit_us)).select(
        *PARTITION,
        "offset",
        "timestamp",
        F.floor(lateness_us / F.lit(1000)).cast("long").alias("lateness_ms"),
    ).distinct()


def key_distribution(records: DataFrame) -> DataFrame:
    """Per topic and key (null keys together): records, share of the topic, partitions.

    Counting runs in two partial aggregations, so a hot key costs no more
    than a cold one; the per-topic totals are one row per topic.
    """
    per_part = records.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_part.groupBy("topic", "key").agg(
        F.sum("_n").cast("long").alias("n_records"), F.count(F.lit(1)).cast("long").alias("n_partitions")
    )
    totals = per_key.groupBy("topic").agg(F.sum("n_records").alias("_total"))
    return per_key.join(F.broadcast(totals), "topic").select(
        "topic",
        "key",
        "n_records",
        (F.col("n_records") / F.col("_total")).alias("share"),
        "n_partitions",
    )


def producer_retries(records: DataFrame) -> DataFrame:
    """Groups of records with equal key, value and timestamp at several offsets of a partition."""
    g = records.groupBy(*PARTITION, "key", "value", "timestamp").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).cast("long").alias("n_copies"),
    )
    return g.filter(F.col("n_copies") >= 2).select(
        *PARTITION, "key", "timestamp", "first_offset", "last_offset", "n_copies"
    )


def consumer_lag(commits: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Lag of each group behind each snapshot of its partitions, from its latest earlier commit.

    An as-of join written as one ordered scan: commit rows and snapshot rows
    of a group's partition are sorted by time (commits first on ties, then
    by commit id) and each snapshot takes the last commit seen.
    """
    groups = commits.select("group_id", *PARTITION).distinct()
    snaps = snapshots.join(groups, PARTITION).select(
        "group_id",
        *PARTITION,
        F.col("snapshot_ts").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("snapshot_id").alias("_id"),
        F.lit(None).cast("long").alias("_committed"),
        "end_offset",
        "snapshot_ts",
    )
    comm = commits.select(
        "group_id",
        *PARTITION,
        F.col("commit_ts").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("commit_id").alias("_id"),
        F.col("committed_offset").alias("_committed"),
        F.lit(None).cast("long").alias("end_offset"),
        F.lit(None).cast("timestamp").alias("snapshot_ts"),
    )
    w = Window.partitionBy("group_id", *PARTITION).orderBy("_t", "_kind", "_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    both = snaps.unionByName(comm).withColumn("committed_offset", F.last("_committed", ignorenulls=True).over(w))
    return both.filter((F.col("_kind") == 1) & F.col("committed_offset").isNotNull()).select(
        "group_id",
        *PARTITION,
        "snapshot_ts",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits that moved a group backwards on a partition, with the rewind."""
    w = Window.partitionBy("group_id", *PARTITION).orderBy("commit_ts", "commit_id")
    c = commits.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return c.filter(F.col("committed_offset") < F.col("previous_offset")).select(
        "commit_id",
        "group_id",
        *PARTITION,
        "commit_ts",
        "previous_offset",
        "committed_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewind"),
    )


def run_ranges(runs: DataFrame, snapshots: DataFrame, commits: DataFrame) -> DataFrame:
    """Offset range ``[from_offset, to_offset)`` each job run read per input partition.

    ``runs`` has ``run_id, job_name, group_id, start_mode, input_topics,
    started_at, stopped_at``. Partitions are those seen in the snapshots.
    """
    parts = snapshots.select(*PARTITION).distinct()
    rp = (
        runs.select(
            "run_id",
            "job_name",
            "group_id",
            "start_mode",
            "started_at",
            "stopped_at",
            F.explode("input_topics").alias("topic"),
        )
        .join(parts, "topic")
        .withColumn("_until", F.coalesce(F.col("stopped_at"), F.lit("9999-12-31 00:00:00").cast("timestamp")))
    )
    start_b = bounds_at_times(snapshots, rp, "started_at", ["run_id"])
    stop_b = bounds_at_times(snapshots, rp, "_until", ["run_id"]).select(
        "run_id", *PARTITION, F.col("end_offset").alias("to_offset")
    )
    committed = commits_at_starts(rp, commits)
    r = rp.join(start_b, ["run_id", *PARTITION]).join(stop_b, ["run_id", *PARTITION]).join(
        committed, ["run_id", *PARTITION], "left"
    )
    mode = F.col("start_mode")
    from_offset = (
        F.when(mode == "earliest", F.col("log_start_offset"))
        .when(mode == "latest", F.col("end_offset"))
        .when(
            mode == "committed",
            F.greatest(F.coalesce(F.col("committed_offset"), F.col("end_offset")), F.col("log_start_offset")),
        )
    )
    return r.select("run_id", "job_name", *PARTITION, from_offset.alias("from_offset"), "to_offset")


def commits_at_starts(starts: DataFrame, commits: DataFrame) -> DataFrame:
    """``committed_offset`` of the latest commit up to ``started_at``, per run and partition.

    As in :func:`consumer_lag`, one ordered scan replaces joining every run
    with every commit of its group. Runs without an earlier commit have no row.
    """
    keys = ["group_id", *PARTITION]
    begun = starts.select(*keys, F.col("started_at").alias("_t"), "run_id")
    made = commits.select(*keys, F.col("commit_ts").alias("_t"), "commit_id", F.struct("committed_offset").alias("_c"))
    in_time = Window.partitionBy(*keys).orderBy("_t", F.asc_nulls_last("commit_id"))
    latest = F.last("_c", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    both = begun.unionByName(made, allowMissingColumns=True).withColumn("_c", latest)
    return both.where("run_id IS NOT NULL AND _c IS NOT NULL").select("run_id", *PARTITION, "_c.committed_offset")


def records_below(records: DataFrame, places: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """``n_below`` for every ``topic, partition, at`` of ``places``: distinct records with a lower offset.

    Places are sorted in among the records of their offset chunk, where a
    running count passes them; the records of earlier chunks are added from
    one count per chunk.
    """
    marks = places.where("at IS NOT NULL").select(*PARTITION, F.col("at").alias("offset"), F.lit(0).alias("_record"))
    rows = in_offset_chunks(records.select(*RECORD_ID, F.lit(1).alias("_record")).unionByName(marks.distinct()), chunk_offsets, ("_record",))
    in_order = Window.partitionBy(*PARTITION, CHUNK).orderBy("offset", "_record")
    # Copies of a record follow each other; only the first one counts.
    copy = F.coalesce(F.lag(F.struct("offset", "_record")).over(in_order) == F.struct("offset", "_record"), F.lit(False))
    rows = rows.withColumn("_counts", F.when(copy, 0).otherwise(F.col("_record")))
    passed = rows.withColumn("_passed", F.sum("_counts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).where("_record = 0")
    earlier = Window.partitionBy(*PARTITION).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy(*PARTITION, CHUNK).agg(F.sum("_counts").alias("_n")).select(
        *PARTITION, CHUNK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carry")
    )
    return passed.join(carry, [*PARTITION, CHUNK]).select(
        *PARTITION, F.col("offset").alias("at"), (F.col("_passed") + F.col("_carry")).alias("n_below")
    )


def run_read_ranges(ranges: DataFrame, records: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """``n_records`` read per run and partition: distinct records in ``[from, to)``.

    ``records`` may hold archive copies. The records below either end are
    counted and subtracted, so no record is compared with any range.
    """
    ranges = reuse(ranges.select("run_id", *PARTITION, "from_offset", "to_offset"))
    ends = [ranges.select(*PARTITION, F.col(c).alias("at")) for c in ("from_offset", "to_offset")]
    below = reuse(records_below(records, ends[0].unionByName(ends[1]), chunk_offsets))
    low, high = (below.select(*PARTITION, F.col("at").alias(c), F.col("n_below").alias(n)) for c, n in (("from_offset", "_low"), ("to_offset", "_high")))
    read = F.greatest(F.lit(0), F.coalesce(F.col("_high") - F.col("_low"), F.lit(0)))
    return ranges.join(low, [*PARTITION, "from_offset"], "left").join(high, [*PARTITION, "to_offset"], "left").select(
        "run_id", *PARTITION, "from_offset", "to_offset", read.cast("long").alias("n_records")
    )


def run_coverage(ranges: DataFrame, records: DataFrame, snapshots: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Per job and partition: records never read, read once, read more than once, and total reads.

    The ends of a job's ranges cut a partition into stretches that were read
    equally often. The records of a stretch follow from those below its ends.
    ``records`` may hold archive copies.
    """
    job = ["job_name", *PARTITION]
    ends = last_bounds(snapshots).select(*PARTITION, F.col("end_offset").alias("_end"))
    ranges = reuse(ranges.select(*job, "from_offset", "to_offset").join(ends, PARTITION))
    low, high = F.col("from_offset"), F.least("to_offset", "_end")
    steps = ranges.where(low < high).select(
        *job, F.inline(F.array(F.struct(low.alias("at"), F.lit(1).alias("step")), F.struct(high.alias("at"), F.lit(-1).alias("step"))))
    )
    jobs = ranges.select(*job, F.col("_end").alias("at")).distinct()
    below = reuse(records_below(records, steps.select(*PARTITION, "at").unionByName(jobs.select(*PARTITION, "at")), chunk_offsets))
    along = Window.partitionBy(*job).orderBy("at")
    stretches = (
        steps.groupBy(*job, "at").agg(F.sum("step").alias("step")).join(below, [*PARTITION, "at"])
        .select(*job, F.sum("step").over(along).alias("reads"), (F.lead("n_below").over(along) - F.col("n_below")).alias("n"))
    )
    read = stretches.groupBy(*job).agg(
        F.sum(F.when(F.col("reads") == 1, F.col("n"))).alias("_once"),
        F.sum(F.when(F.col("reads") >= 2, F.col("n"))).alias("_more"),
        F.sum(F.col("reads") * F.col("n")).alias("_reads"),
    )
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    total, once, more = (count(c) for c in ("n_below", "_once", "_more"))
    return jobs.join(below, [*PARTITION, "at"], "left").join(read, job, "left").select(
        *job,
        total.alias("n_records"),
        (total - once - more).alias("n_unread"),
        once.alias("n_read_once"),
        more.alias("n_read_more"),
        count("_reads").alias("n_reads"),
    )
