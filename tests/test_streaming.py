"""Streaming jobs equal their batch forms, across micro-batch splits and restarts.

Feed rows are staged as one file per landing slot (modification times in
slot order), the way the feed lands; the topic archive is staged as a few
files with some archive copies landing in later files.
"""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from runnel.plans import feed_reports as feedr
from runnel.plans import topic_jobs
from runnel.sources.feed import distinct_events, read_feed, with_watermark_before
from runnel.sources.literals import job_literals
from runnel.sources.tables import read_table
from runnel.streaming import capitalize as C
from runnel.streaming import corrections as K
from runnel.streaming import jobs as S

N_BATCHES = 24


def _stage_feed(tables, folder, batches, first_index=0):
    t = pq.read_table(os.path.join(tables, "status_events.parquet"))
    os.makedirs(folder, exist_ok=True)
    import pyarrow.compute as pc

    for i, b in enumerate(batches):
        part = t.filter(pc.equal(t["batch_no"], b))
        path = os.path.join(folder, f"batch_{b:06d}.parquet")
        pq.write_table(part, path)
        stamp = 1_700_000_000 + first_index + i
        os.utime(path, (stamp, stamp))


def _batches(tables):
    t = pq.read_table(os.path.join(tables, "status_events.parquet"), columns=["batch_no"])
    return sorted(set(t["batch_no"].to_pylist()))[:N_BATCHES]


def _same(df_a, df_b):
    cols, a = spark_rows(df_a)
    _, b = spark_rows(df_b.select(*cols))
    only_a, only_b = multiset_diff(a, b)
    assert not only_a and not only_b, (only_a[:3], only_b[:3])


@pytest.fixture
def feed_subset(spark, sf01, scratch):
    batches = _batches(sf01)
    landing = os.path.join(scratch, "landing")
    return sf01, batches, landing


def test_window_concat_stream_with_restart(spark, feed_subset, scratch):
    tables, batches, landing = feed_subset
    half = len(batches) // 2
    _stage_feed(tables, landing, batches[:half])
    literals = job_literals(read_table(spark, tables, "seed_messages"), "window_concat")
    lit_dir = os.path.join(scratch, "literals")
    S.stage_literals(spark, literals, lit_dir, S.first_batch_stamp(spark, S.landing_files(landing)[0]))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    S.run_window_concat(spark, landing, lit_dir, out, ckpt)
    _stage_feed(tables, landing, batches[half:], half)
    S.run_window_concat(spark, landing, lit_dir, out, ckpt)
    rows = distinct_events(read_feed(spark, landing).filter(F.col("value").isNotNull()))
    _same(spark.read.parquet(out), feedr.closed_windows(rows, literals))


def test_capitalize_stream_restarts_emit_everything_once(spark, sf001, scratch):
    log = read_table(spark, sf001, "topic_log")
    literals = job_literals(read_table(spark, sf001, "seed_messages"), "capitalize")
    S.stage_literals(spark, literals, f"{scratch}/literals")
    parts = log.randomSplit([1.0, 1.0, 1.0], seed=3)
    # Copies of records from the first file land again in the last one.
    parts[2] = parts[2].unionByName(parts[0].limit(50))
    for part in parts:
        part.write.mode("append").parquet(f"{scratch}/archive")
        C.capitalize_stream(spark, f"{scratch}/archive", f"{scratch}/literals", scratch, ["svc.status", "svc.status.replay"], "out").awaitTermination()
    want = topic_jobs.capitalize_job(spark, sf001)
    _same(C.written_messages(spark, scratch), want)
    _same(C.output_records(spark, scratch).select(F.col("value").cast("string")), want.select("value"))


def test_written_offsets_are_kept_as_intervals(spark):
    draw, seen, known = random.Random(2), spark.createDataFrame([], "topic string, partition int, chunk long, offset long, last long"), set()
    for _ in range(3):
        rows = [("t", draw.randrange(2), draw.choice([0, C.CHUNK - 40, 500_000]) + draw.randrange(80), "x") for _ in range(150)]
        batch = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
        new = C.unseen_records(batch, seen)
        got = [(r.partition, r.offset) for r in new.collect()]
        assert sorted(got) == sorted({r[1:3] for r in rows} - known)
        known |= {r[1:3] for r in rows}
        seen = spark.createDataFrame(C.with_intervals(seen, new).collect(), seen.schema)
        intervals = [(r.partition, r.offset, r.last) for r in seen.collect()]
        assert sorted((p, o) for p, first, last in intervals for o in range(first, last + 1)) == sorted(known)
        gaps = sum((p, o + 1) not in known or (o + 1) % C.CHUNK == 0 for p, o in known)
        assert len(intervals) == gaps


def test_feed_ingest_stream_flags_like_batch(spark, feed_subset, scratch):
    from runnel.streaming.ingest import run_ingest

    tables, batches, landing = feed_subset
    half = len(batches) // 2
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _stage_feed(tables, landing, batches[:half])
    run_ingest(spark, landing, out, ckpt, 600.0)
    _stage_feed(tables, landing, batches[half:], half)
    run_ingest(spark, landing, out, ckpt, 600.0)
    rows = distinct_events(read_feed(spark, landing), ("device_id", "ts", "value", "batch_no"))
    _same(spark.read.parquet(out), feedr.flag_late_rows(rows, 600.0))


def test_window_stream_on_the_alert_fixture(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    # Made-up feed: four landing files, stored out of order, with a late row.
    day = dt.datetime(2024, 1, 1)
    batches = [
        [(2, 2, "CRITICAL"), (1, 1, "OK")],
        [(3, 9, "WARN"), (4, 10, "x")],
        [(5, 35, "y")],
        [(6, 3, "late")],
    ]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for b, rows in enumerate(batches):
        table = pa.table(
            {
                "seq": pa.array([r[0] for r in rows], pa.int64()),
                "device_id": pa.array([1] * len(rows), pa.int64()),
                "ts": pa.array([day + dt.timedelta(seconds=r[1]) for r in rows], pa.timestamp("us", tz="UTC")),
                "value": pa.array([r[2] for r in rows], pa.string()),
                "batch_no": pa.array([b] * len(rows), pa.int32()),
                "arrived_at": pa.array([day + dt.timedelta(seconds=40 + b)] * len(rows), pa.timestamp("us", tz="UTC")),
            }
        )
        path = os.path.join(landing, f"batch_{b:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + b, 1_700_000_000 + b))
    lit_dir = os.path.join(scratch, "literals")
    S.stage_literals(spark, spark.createDataFrame([], "job_name string, pos int, value string"), lit_dir, F.lit(day))
    out = os.path.join(scratch, "out")
    S.run_window_concat(spark, landing, lit_dir, out, os.path.join(scratch, "ckpt"))
    got = sorted((r["window_start"], r["n_items"], r["value"]) for r in spark.read.parquet(out).collect())
    assert got == [(day, 3, "OKCRITICALWARN"), (day + dt.timedelta(seconds=10), 1, "x")]


def test_stamped_slots_may_share_a_micro_batch(spark, scratch):
    # Made-up feed: a late row, a redelivered one, one without text and one at the very end of its window.
    rows = [
        (1, 1, "00:10:00", "a", 0), (2, 1, "01:20:00", "b", 1), (3, 1, "00:30:00", "late", 2), (2, 1, "01:20:00", "b", 2),
        (4, None, "01:59:59", None, 2), (5, 2, "03:00:00", "c", 3), (6, 2, "01:40:00", "late", 4), (7, 2, "02:10:00", "late", 4), (8, 2, "03:30:00", "d", 4),
    ]
    feed = spark.createDataFrame(rows, "seq long, device_id long, ts string, value string, batch_no int").withColumn(
        "ts", F.to_timestamp(F.concat(F.lit("2024-01-01 "), "ts"))
    )
    for cuts in ([5], [2, 5], [1, 2, 3, 4, 5]):
        work, first = os.path.join(scratch, str(len(cuts))), 0
        for last in cuts:
            slots = (F.col("batch_no") >= first) & (F.col("batch_no") < last)
            with_watermark_before(feed, 0.0).where(slots).write.mode("append").parquet(f"{work}/landing")
            S.run_window_counts(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint", max_files_per_trigger=None)
            first = last
        got = sorted((r.window_start.hour, r.n_events) for r in spark.read.parquet(f"{work}/out").collect())
        assert got == [(0, 1), (1, 2)], cuts


def test_corrected_windows_equal_the_whole_feed(spark, sf001, scratch):
    feed = read_table(spark, sf001, "status_events").where("value IS NOT NULL")
    literals = job_literals(read_table(spark, sf001, "seed_messages"), "window_concat")
    first_ts = feed.agg(F.min(F.struct("batch_no", "ts"))["ts"]).scalar()
    S.stage_literals(spark, literals, f"{scratch}/literals", first_ts)
    with_watermark_before(feed, 0.0).write.parquet(f"{scratch}/landing")
    K.late_rows_stream(spark, f"{scratch}/landing", f"{scratch}/late", f"{scratch}/late-checkpoint").awaitTermination()
    S.run_window_concat(spark, f"{scratch}/landing", f"{scratch}/literals", f"{scratch}/out", f"{scratch}/checkpoint", max_files_per_trigger=None)
    corrected = K.correct_output(spark, f"{scratch}/landing", f"{scratch}/literals", f"{scratch}/out", f"{scratch}/late", f"{scratch}/corrections")

    # The whole feed in plain Python: texts of each window in order of time, literals first.
    rows = {(r.ts.timestamp(), 1, r.seq, r.value) for r in feed.collect()}
    stamp = min((r.batch_no, r.ts.timestamp()) for r in feed.collect())[1]
    rows |= {(stamp, 0, r.pos, r.value) for r in literals.collect()}
    last, whole = max(r[0] for r in rows), {}
    for r in sorted(rows):
        whole.setdefault(r[0] // 10 * 10, []).append(r[3])
    got = K.read_corrected(spark, f"{scratch}/out", f"{scratch}/corrections").collect()
    want = {start: "".join(texts) for start, texts in whole.items() if start + 10 <= last}
    assert len(got) == len(want) and {r.window_start.timestamp(): r.value for r in got} == want

    dropped = {r.window_start: r.n_dropped for r in feedr.watermark_dropped_rows(spark, sf001).collect()}
    assert dropped and {r.window_start: r.n_late for r in corrected.collect()} == dropped
    assert all(r.n_written + r.n_late == len(whole[r.window_start.timestamp()]) for r in corrected.collect())
    assert sum(r.n_dropped for r in K.late_rows_per_slot(spark, f"{scratch}/late").collect()) == sum(dropped.values())
