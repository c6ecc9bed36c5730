"""Alerts for devices that turn critical and do not recover in time.

An outage begins with a device's first CRITICAL, and with the first one after
an OK. It raises one alert if no OK follows within ``wait_seconds``, as soon as
the watermark has passed that time, so a device that falls silent is reported
too. After every micro-batch the job saves the events that a later alert may
depend on: those of the last ``wait_seconds`` before the watermark and all after
it, and each device's last event before them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.session import reuse
from runnel.sources.feed import read_feed_stream
from runnel.streaming.ledger import enter, last_attempt, new_attempt, read_results

ALERTS = "device_id long, seq long, critical_at timestamp, alert_batch int"
_EVENT = "device_id long, seq long, ts timestamp, critical boolean"
#: The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def status_changes(rows: DataFrame) -> DataFrame:
    """``device_id, seq, ts, critical`` of the events that say CRITICAL or OK, each once."""
    status = F.upper(F.btrim("value", F.lit(WHITE_SPACE)))
    return rows.where(status.isin("CRITICAL", "OK")).select("device_id", "seq", "ts", (status == "CRITICAL").alias("critical")).distinct()


def unrecovered(events: DataFrame, wait_us: int) -> DataFrame:
    """The CRITICAL events that begin an outage without an OK in time, with ``due_us``, the end of the wait."""
    in_order = Window.partitionBy("device_id").orderBy("ts", "seq")
    changes = events.withColumn("was_critical", F.coalesce(F.lag("critical").over(in_order), F.lit(False)))
    # Where only changes are left, the event after a CRITICAL is the first OK after it.
    changes = changes.where(F.col("critical") != F.col("was_critical")).withColumns({
        "next_ok": F.unix_micros(F.lead("ts").over(in_order)), "due_us": F.unix_micros("ts") + wait_us
    })
    return changes.where(F.col("critical") & (F.col("next_ok").isNull() | (F.col("next_ok") > F.col("due_us"))))


def take_batch(spark: SparkSession, folder: str, batch_id: int, arrived: DataFrame, wait_seconds: float, delay_seconds: float) -> None:
    """Take in landed rows, write the alerts that fall due and save the events still needed; a repeated batch changes nothing."""
    before = last_attempt(spark, folder)
    if before and int(before.split("-")[0]) >= batch_id:
        return
    attempt, rows = new_attempt(batch_id), reuse(arrived)
    wait_us, delay_us = round(wait_seconds * 1_000_000), round(delay_seconds * 1_000_000)
    old = spark.read.parquet(f"{folder}/ledger/{before}").first().watermark_us if before else None
    late = F.coalesce(F.unix_micros("ts") < F.coalesce("wm_before_us", F.lit(old).cast("long")), F.lit(False))
    # One row for each landing slot of the micro-batch, of which those count that move the watermark.
    slots = sorted(rows.where("ts IS NOT NULL").groupBy("batch_no").agg(F.max(F.unix_micros("ts")), F.count_if(late)).collect())
    reached, watermark = [], old
    for slot, latest, _ in slots:
        if watermark is None or latest - delay_us > watermark:
            watermark = latest - delay_us
            reached.append((slot, watermark))

    events = status_changes(rows.where(F.col("ts").isNotNull() & ~late))
    if before:
        events = events.unionByName(spark.read.schema(_EVENT).parquet(f"{folder}/state/{before}")).distinct()
    events = reuse(events)
    first_due = F.lit(-(2**63) if old is None else old).cast("long")
    due = unrecovered(events, wait_us).where((F.col("due_us") >= first_due) & (F.col("due_us") < F.lit(watermark).cast("long")))
    passed = F.from_json(F.lit(json.dumps([{"slot": slot, "w": w} for slot, w in reached])), "array<struct<slot int, w long>>")
    raising = F.filter(passed, lambda s: s["w"] > F.col("due_us"))
    alerts = due.select("device_id", "seq", F.col("ts").alias("critical_at"), F.get(raising, F.lit(0))["slot"].alias("alert_batch"))
    alerts.write.parquet(f"{folder}/alerts/{attempt}")

    recent = F.coalesce(F.unix_micros("ts") >= F.lit(watermark).cast("long") - wait_us, F.lit(True))
    last = events.where(~recent).groupBy("device_id").agg(F.max(F.struct("ts", "seq", "critical")).alias("last")).select("device_id", "last.*")
    events.where(recent).unionByName(last.select(events.columns)).write.parquet(f"{folder}/state/{attempt}")
    enter(spark, folder, attempt, watermark, sum(n for _, _, n in slots))


def alert_stream(
    spark: SparkSession, feed_dir: str, folder: str, wait_seconds: float = 900.0, delay_seconds: float = 600.0,
    max_files_per_trigger: int | None = 1, available_now: bool = True,
) -> StreamingQuery:
    """Start raising alerts over the feed landing in ``feed_dir``; started again with the same ``folder``, the job goes on.

    Rows without a device or value are ignored. Read more than one landing slot
    at a time only if rows land with ``wm_before_us``.
    """
    feed = read_feed_stream(spark, feed_dir, max_files_per_trigger).where("device_id IS NOT NULL AND value IS NOT NULL")
    writer = feed.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(
        lambda rows, batch_id: take_batch(rows.sparkSession, folder, batch_id, rows, wait_seconds, delay_seconds)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def raised_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far: ``device_id, seq, critical_at, alert_batch``."""
    return read_results(spark, folder, "alerts", ALERTS)
