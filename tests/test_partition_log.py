"""Offset bookkeeping: chunked ordered scans equal unchunked ones; the upsert laws."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from runnel.operators import partition_log as PL
from runnel.plans import offset_table
from runnel.sources.versions import read_newest
from runnel.sources.tables import read_table


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_offset_gaps_and_late_records_do_not_depend_on_chunking(spark, sf001):
    log = read_table(spark, sf001, "topic_log")
    gap_cols = ["topic", "partition", "gap_start", "gap_end", "n_missing"]
    assert _rows(PL.offset_gaps(log, chunk_offsets=97), gap_cols) == _rows(PL.offset_gaps(log), gap_cols)
    late_cols = ["topic", "partition", "offset", "lateness_ms"]
    assert _rows(PL.late_records(log, 60, chunk_offsets=53), late_cols) == _rows(PL.late_records(log, 60), late_cols)


def test_gap_sum_matches_summary(spark, sf001):
    log = read_table(spark, sf001, "topic_log")
    gaps = {}
    for r in PL.offset_gaps(log, chunk_offsets=101).collect():
        gaps[(r["topic"], r["partition"])] = gaps.get((r["topic"], r["partition"]), 0) + r["n_missing"]
    for r in PL.partition_summary(log).collect():
        assert gaps.get((r["topic"], r["partition"]), 0) == r["n_missing"]


def test_upsert_is_order_and_batch_independent(spark, sf001, scratch):
    commits = read_table(spark, sf001, "consumer_commits")
    want = _rows(offset_table.merge_commits(None, commits), offset_table.COLUMNS)
    ids = [r["commit_id"] for r in commits.select("commit_id").collect()]
    random.Random(5).shuffle(ids)
    third = len(ids) // 3
    batches = [ids[:third], ids[third : 2 * third], ids[2 * third :]]
    path = os.path.join(scratch, "offsets")
    for b in [batches[2], batches[0], batches[0], batches[1]]:
        offset_table.upsert(spark, path, commits.filter(commits.commit_id.isin(b)))
    got = _rows(read_newest(spark, path), offset_table.COLUMNS)
    assert got == want


def test_reads_are_counted_per_range_and_stretch(spark):
    offsets = [3, 4, 4, 7, 8, 9, 15, 20, 21]  # made-up log with gaps and one copy
    log = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    spans = [("a", 0, 5), ("a", 4, 9), ("a", 9, 9), ("b", 8, 50), ("b", 30, 2), ("c", None, 4)]
    ranges = spark.createDataFrame(
        [(i, job, "t", 0, lo, hi) for i, (job, lo, hi) in enumerate(spans)],
        "run_id long, job_name string, topic string, partition int, from_offset long, to_offset long",
    )
    snaps = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2), "t", 0, 0, 21)],
        "snapshot_id long, snapshot_ts timestamp, topic string, partition int, log_start_offset long, end_offset long",
    )
    inside = lambda lo, hi, o: lo is not None and lo <= o < hi
    for chunk in (2, 5, 1 << 22):
        got = _rows(PL.run_read_ranges(ranges, log, chunk), ["run_id", "n_records"])
        assert got == [(i, sum(inside(lo, hi, o) for o in set(offsets))) for i, (_, lo, hi) in enumerate(spans)]
        want = []
        for job in "abc":
            reads = [sum(inside(lo, hi, o) for j, lo, hi in spans if j == job) for o in set(offsets) if o < 21]
            want.append((job, len(reads), reads.count(0), reads.count(1), sum(r > 1 for r in reads), sum(reads)))
        cols = ["job_name", "n_records", "n_unread", "n_read_once", "n_read_more", "n_reads"]
        assert _rows(PL.run_coverage(ranges, log, snaps, chunk), cols) == want


def test_run_coverage_laws(spark, sf001):
    from runnel.plans import topic_reports

    for r in topic_reports.run_coverage(spark, sf001).collect():
        assert r["n_unread"] + r["n_read_once"] + r["n_read_more"] == r["n_records"]
        assert r["n_reads"] >= r["n_read_once"] + 2 * r["n_read_more"]


def test_consumer_lag_prefers_larger_commit_id_on_ties(spark):
    t = dt.datetime(2026, 3, 2, 12)
    commits = spark.createDataFrame(
        [(1, "g", "t", 0, 10, t, None), (2, "g", "t", 0, 7, t, ""), (3, "g ", "t", 0, 3, t, None)],
        "commit_id long, group_id string, topic string, partition int, committed_offset long, commit_ts timestamp, metadata string",
    )
    snaps = spark.createDataFrame(
        [(1, t, "t", 0, 0, 20), (2, t - dt.timedelta(hours=1), "t", 0, 0, 15)],
        "snapshot_id long, snapshot_ts timestamp, topic string, partition int, log_start_offset long, end_offset long",
    )
    rows = {(r["group_id"], r["snapshot_ts"]): (r["committed_offset"], r["lag"]) for r in PL.consumer_lag(commits, snaps).collect()}
    assert rows == {("g", t): (7, 13), ("g ", t): (3, 17)}


def test_archive_merge_inserts_only_absent_records(spark, sf001, scratch):
    from runnel.plans import archive_table
    from runnel.sources.topic import RECORD_ID

    log = read_table(spark, sf001, "topic_log")
    first = log.filter(log.partition % 2 == 0)
    path = os.path.join(scratch, "archive")
    archive_table.merge_export(spark, path, first)
    added = archive_table.merge_export(spark, path, log)
    again = archive_table.merge_export(spark, path, log)
    table = archive_table.read_archive_table(spark, path)
    distinct = log.select(*RECORD_ID).distinct().count()
    assert again == 0
    assert table.count() == distinct == table.select(*RECORD_ID).distinct().count()
    assert added == distinct - first.select(*RECORD_ID).distinct().count()


def test_command_line_lists_and_runs_jobs(spark, sf001, scratch):
    from runnel.__main__ import jobs, main

    found = jobs()
    assert {"capitalize_job", "distinct_runs", "consumer_lag", "committed_offsets_upsert"} <= set(found)
    out = os.path.join(scratch, "cli-out")
    assert main(["offset_resets", "--tables", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).columns[0] == "commit_id"


def test_start_times_are_utc_whatever_the_session_zone(spark, sf001):
    from runnel.plans import topic_reports

    want = sorted(r["offset"] for r in topic_reports.start_latest(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = sorted(r["offset"] for r in topic_reports.start_latest(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_a_long_partition_is_ordered_in_many_small_chunks(spark):
    # Made up: one partition whose last record is late, all of it exported twice.
    rows = spark.range(200_000).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.when(F.col("id") == 199_999, 0).otherwise(F.col("id"))).alias("timestamp"),
    )
    records = rows.unionByName(rows)
    chunks = PL.in_offset_chunks(records, PL.CHUNK_OFFSETS).groupBy(PL.CHUNK).count().collect()
    assert len(chunks) == 4 and max(c["count"] for c in chunks) <= 2 * 65_536
    assert [(r.offset, r.lateness_ms) for r in PL.late_records(records).collect()] == [(199_999, 199_998_000)]
    places = spark.createDataFrame([("t", 0, at) for at in (0, 70_000, 70_000, 300_000)], "topic string, partition int, at long")
    assert sorted((r["at"], r.n_below) for r in PL.records_below(records, places).collect()) == [(0, 0), (70_000, 70_000), (300_000, 200_000)]
