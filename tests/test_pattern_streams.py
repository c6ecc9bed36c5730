"""Pattern jobs over live feeds against brute force, with restarts and repeated batches."""

from __future__ import annotations

import datetime as dt
import random

import brute
import pytest
from pyspark.sql import functions as F

from runnel.operators import patterns as P
from runnel.operators.patterns import held_back_runs
from runnel.plans.sequence import sequence_runs
from runnel.sources.feed import with_watermark_before
from runnel.streaming import patterns as R
from runnel.streaming.ledger import read_ledger

DAY = dt.datetime(2024, 1, 1)
PREFIX = "Evaluated these states "


def released_by(values):
    """(i, j, t): each duplicate-free slice with the first event from its end on that leaves no earlier run open."""
    starts = [r for _, _, r in brute.positions(values)]
    found = []
    for i, j in brute.all_distinct_slices(values):
        by = next((t for t in range(j, len(values) + 1) if starts[t - 1] >= i), None)
        found += [(i, j, by)] if by else []
    return found


def test_runs_are_held_back_until_no_earlier_one_is_open(spark):
    draw = random.Random(1)
    lists = {k: draw.choices("abcdef"[: 2 + k % 5], k=draw.randrange(1, 25)) for k in range(40)} | {99: list("aba"), 100: ["x"]}
    rows = [(k, i, v) for k, values in lists.items() for i, v in enumerate(values, 1)]
    runs = sequence_runs(spark.createDataFrame(rows, "k long, at long, v string"), ["k"], ["at"], "v", slices=5)
    got = sorted(tuple(r) for r in held_back_runs(runs, ["k"], value="v", seq="at").collect())
    assert got == sorted((k, i, j, t, t, PREFIX + ":".join(v[i - 1 : j])) for k, v in lists.items() for i, j, t in released_by(v))
    assert [g[1:4] for g in got if g[0] == 99] == [(1, 1, 1), (1, 2, 2), (2, 2, 3), (2, 3, 3)]


@pytest.fixture
def feed():
    """Made-up feed of 12 landing slots with late rows, ties, redelivered copies and rows to ignore."""
    draw = random.Random(4)
    rows = []
    for seq in range(500):
        slot = draw.randrange(12)
        at = DAY + dt.timedelta(minutes=slot * 5 + draw.randrange(-15, 5), seconds=draw.choice([0, 0, 30]))
        rows.append((seq, draw.choice([7, 7, 7, 1, 2, None]), at, draw.choice(["OK", "ok", "WARN", "CRIT", "é", None]), slot))
    return rows + [(*r[:4], min(11, r[4] + draw.randrange(2))) for r in rows[::9]]


def expected_matches(rows, delay, followed):
    rows = [r for r in rows if r[1] is not None and r[3] is not None]
    before, latest = {}, None
    for slot in range(12):
        before[slot] = latest
        latest = max([latest, *(r[2] - delay for r in rows if r[4] == slot)], key=lambda t: t or dt.datetime.min)
    kept = sorted({(r[1], r[2], r[0], r[3]) for r in rows if before[r[4]] is None or r[2] >= before[r[4]]})
    n_late = sum(before[r[4]] is not None and r[2] < before[r[4]] for r in rows)
    found = []
    for device in {k[0] for k in kept}:
        events = [k for k in kept if k[0] == device]
        values = [k[3] for k in events]
        for i, j in brute.all_distinct_slices(values):
            if (i < j < len(events) and events[j][1] < latest) if followed else events[j - 1][1] <= latest:
                found.append((device, i, j, PREFIX + ":".join(values[i - 1 : j])))
    return sorted(found), n_late


@pytest.mark.parametrize("pattern, cuts", [(R.FOLLOWED, [3, 4, 9]), (R.DISTINCT, [6]), (R.DISTINCT, [])])
def test_device_streams_equal_brute_force_across_restarts(spark, scratch, feed, pattern, cuts):
    table = spark.createDataFrame(feed, "seq long, device_id long, ts timestamp, value string, batch_no int")
    stamped = with_watermark_before(table.where("device_id IS NOT NULL AND value IS NOT NULL"), 600.0)
    for first, last in zip([0, *cuts], [*cuts, 12]):
        stamped.where(F.col("batch_no").between(first, last - 1)).write.mode("append").parquet(f"{scratch}/landing")
        R.device_patterns(spark, f"{scratch}/landing", scratch, pattern, max_files_per_trigger=None).awaitTermination()
    if pattern == R.DISTINCT:
        R.feed_ended(spark, scratch, pattern)
    want, n_late = expected_matches(feed, dt.timedelta(minutes=10), pattern == R.FOLLOWED)
    assert sorted(tuple(r) for r in R.feed_matches(spark, scratch).collect()) == want
    assert n_late > 0 and read_ledger(spark, scratch).agg(F.sum("n_late")).first()[0] == n_late


@pytest.mark.parametrize("pattern", [R.FOLLOWED, R.HELD_BACK])
def test_topic_stream_survives_repeated_and_broken_batches(spark, scratch, pattern):
    draw = random.Random(6)
    records = [("t", i % 3, i, DAY + dt.timedelta(seconds=draw.randrange(50)), draw.choice("abcdefgh"), DAY + dt.timedelta(hours=i // 20), i // 20) for i in range(80)]
    schema = "topic string, partition int, offset long, timestamp timestamp, value string, batch_start timestamp, batch_no int"
    table = spark.createDataFrame(records, schema)
    for batch in range(4):
        rows = table.where(F.col("batch_no") == batch).select(*R.TOPIC.columns)
        # An attempt that ended before it reached the ledger leaves tables that must not count.
        rows.write.parquet(f"{scratch}/matches/{batch:012d}-broken")
        for _ in range(2 if batch == 2 else 1):
            R.advance(spark, scratch, batch, rows.union(rows), R.TOPIC, pattern)
    ordered = sorted(records, key=lambda r: (r[6], r[3], r[1], r[2]))
    values = [r[4] for r in ordered]
    text = lambda i, j: PREFIX + ":".join(values[i - 1 : j])
    if pattern == R.FOLLOWED:
        want = [(i, j, ordered[j][5], text(i, j)) for i, j in brute.all_distinct_slices(values) if i < j < len(values)]
        got = R.topic_matches(spark, scratch)
    else:
        want = [(i, j, t, ordered[t - 1][5], text(i, j)) for i, j, t in released_by(values)]
        got = R.topic_matches(spark, scratch, ["start_pos", "end_pos", "released_pos"])
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("pattern", [R.FOLLOWED, R.DISTINCT, R.HELD_BACK])
def test_saved_runs_are_not_saved_again(spark, monkeypatch, pattern):
    rows = [("t", pos, value, start, True) for pos, value, start in ((1, "a", 1), (2, "b", 1), (3, "a", 2))]
    runs = spark.createDataFrame(rows, "topic string, pos long, value string, run_start long, fresh boolean").withColumn("batch_start", F.current_timestamp())
    saved = []
    monkeypatch.setattr(P, "reuse", lambda table: saved.append(table) or table)
    assert R.released(runs, R.TOPIC, pattern).count() and not saved
