"""Alerts raised by the stream, over several restarts, against a plain walk through the feed."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from runnel.sources.feed import with_watermark_before
from runnel.sources.tables import read_table
from runnel.streaming import alerts as A

WAIT, DELAY = 900, 600


def expected(rows):
    slots, watermark, after, kept = {}, None, [], {}
    for r in rows:
        slots.setdefault(r.batch_no, set()).add((r.ts.timestamp(), r.seq, r.device_id, r.value.strip(A.WHITE_SPACE).upper()))
    for slot in sorted(slots):
        for ts, seq, device, status in slots[slot]:
            if (watermark is None or ts >= watermark) and status in ("CRITICAL", "OK"):
                kept.setdefault(device, set()).add((ts, seq, status))
        watermark = max(w for w in (watermark, max(slots[slot])[0] - DELAY) if w is not None)
        after.append((slot, watermark))
    found = set()
    for device, events in kept.items():
        events, down = sorted(events), False
        for i, (ts, seq, status) in enumerate(events):
            if status == "CRITICAL" and not down:
                recovered = any(s == "OK" and t <= ts + WAIT for t, _, s in events[i + 1 :])
                batch = next((slot for slot, w in after if w > ts + WAIT), None)
                if not recovered and batch is not None:
                    found.add((device, seq, ts, batch))
            down = status == "CRITICAL"
    return found


@pytest.mark.parametrize("dataset, parts", [("sf0.001", 4), ("odd", 2)])
def test_alerts_equal_a_walk_through_the_feed(spark, data_root, scratch, dataset, parts):
    feed = read_table(spark, os.path.join(data_root, dataset), "status_events").where("device_id IS NOT NULL AND value IS NOT NULL")
    rows = feed.collect()
    landed = with_watermark_before(feed, float(DELAY))
    slots = sorted({r.batch_no for r in rows})
    for i in range(parts):
        part = slots[i * len(slots) // parts : (i + 1) * len(slots) // parts]
        landed.where(F.col("batch_no").between(part[0], part[-1])).write.mode("append").parquet(f"{scratch}/landing")
        A.alert_stream(spark, f"{scratch}/landing", scratch, max_files_per_trigger=None).awaitTermination()
    got = [(r.device_id, r.seq, r.critical_at.timestamp(), r.alert_batch) for r in A.raised_alerts(spark, scratch).collect()]
    want = expected(rows)
    assert want and len(got) == len(want) and set(got) == want


def test_a_device_with_most_of_the_feed_takes_no_longer_for_each_event(spark):
    # Made up: one device, critical and fine in turn; every tenth OK is left out, so that outage lasts for two more seconds.
    rows = spark.range(400_000).where("id % 20 <> 1").select(
        F.lit(7).cast("long").alias("device_id"), F.col("id").alias("seq"), F.timestamp_seconds("id").alias("ts"), (F.col("id") % 2 == 0).alias("critical")
    )
    began = time.monotonic()
    got = A.unrecovered(rows, 2_000_000).agg(F.count("*"), F.count_if(F.col("seq") % 20 == 0)).first()
    assert tuple(got) == (20_000, 20_000)
    assert time.monotonic() - began < 60
