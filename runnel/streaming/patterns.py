"""Duplicate-free run patterns over live feeds.

The events of a sequence (a device, or a whole topic) form one order across
micro-batches. What decides the matches of later events is the run still open:
its events are saved after every micro-batch, with those that are not final
yet. The next batch puts them before its own events and finds the matches with
the same run engine as the batch jobs, so one hot device, or a topic that is a
single sequence, spreads over many tasks. Every match is written once, in the
batch that releases it, also if a batch is repeated after a crash.

Events of a feed arrive out of order. One is final once the watermark has passed
it: the largest time seen so far, less a delay. Rows below the watermark before
their landing slot are late; they are dropped and counted in the ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.functions.text import decode_utf8
from runnel.operators import patterns as P
from runnel.plans.sequence import sequence_runs
from runnel.session import reuse
from runnel.sources.feed import read_feed_stream
from runnel.streaming.ledger import enter, last_attempt, new_attempt, read_results

FOLLOWED, DISTINCT, HELD_BACK = "followed", "distinct", "held back"
FEED_MATCHES = "device_id long, start_pos long, end_pos long, value string"


@dataclass(frozen=True)
class Sequences:
    """Which events belong together, how they are ordered and what else is kept of them.

    ``reported`` names what matches tell of the event that releases them. Without
    ``delay_seconds``, events arrive in order and are final at once. With ``few``,
    a table with a row for each sequence is sent to all tasks, so that the events
    of one long sequence stay spread.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    reported: str
    value: str = "value"
    delay_seconds: float | None = None
    few: bool = False

    @property
    def columns(self) -> list[str]:
        return [*dict.fromkeys([*self.keys, *self.order, self.reported, self.value])]


DEVICES = Sequences(("device_id",), ("ts", "seq"), "ts", delay_seconds=600.0)
TOPIC = Sequences(("topic",), ("batch_no", "timestamp", "partition", "offset"), "batch_start", few=True)


def released(runs: DataFrame, sequences: Sequences, pattern: str) -> DataFrame:
    """The matches that the events marked ``fresh`` release, with what is reported of the event that does. ``runs`` is a saved table."""
    keys, value, seq = list(sequences.keys), sequences.value, sequences.reported
    if pattern == FOLLOWED:
        return P.followed_runs(runs, keys, value=value, seq=seq, next_ok="fresh", saved=True).withColumnRenamed("next_seq", "released_seq")
    if pattern == DISTINCT:
        return P.all_runs(runs, keys, value=value, seq=seq, end_ok="fresh", saved=True).withColumnRenamed("end_seq", "released_seq")
    return P.held_back_runs(runs, keys, value=value, seq=seq, ok="fresh", saved=True)


def advance(
    spark: SparkSession, folder: str, batch_id: int, arrived: DataFrame | None, sequences: Sequences, pattern: str, ended: bool = False
) -> None:
    """Take in the rows that ``arrived``, write the matches they release and save the open runs.

    ``arrived`` has the columns of ``sequences`` and ``wm_before_us``, the watermark
    before the row's landing slot, or null for the one before this batch. Copies of
    an event are equal in all columns. With ``ended``, no more rows will come, so
    events at the watermark are final too.
    """
    before = last_attempt(spark, folder)
    if before and int(before.split("-")[0]) >= batch_id:
        return
    attempt, keys, columns = new_attempt(batch_id), list(sequences.keys), sequences.columns
    of_each = F.broadcast if sequences.few else lambda table: table
    known = spark.read.parquet(f"{folder}/state/{before}") if before else None
    watermark = spark.read.parquet(f"{folder}/ledger/{before}").first().watermark_us if before else None
    n_late, rows = 0, None
    if arrived is not None:
        rows = reuse(arrived)
        if sequences.delay_seconds is not None:
            at = F.unix_micros(sequences.order[0])
            late = F.coalesce(at < F.coalesce("wm_before_us", F.lit(watermark).cast("long")), F.lit(False))
            latest, n_late = rows.agg(F.max(at), F.count_if(late)).first()
            reached = [w for w in (watermark, None if latest is None else latest - round(sequences.delay_seconds * 1_000_000)) if w is not None]
            watermark = max(reached, default=None)
            rows = rows.where(~late)
        rows = rows.select(*columns)

    # Without a delay no event waits, and the run engine removes copies by itself.
    waits = known is not None and sequences.delay_seconds is not None
    waiting = known.where("pos IS NULL").select(*columns) if waits else None
    waiting = rows if waiting is None else waiting if rows is None else waiting.unionByName(rows).distinct()
    final = F.lit(True)
    if sequences.delay_seconds is not None:
        mark = F.lit(watermark).cast("long")
        final = F.coalesce(F.unix_micros(sequences.order[0]) <= mark if ended else F.unix_micros(sequences.order[0]) < mark, F.lit(False))
    events, left = waiting.where(final).withColumn("fresh", F.lit(True)), [waiting.where(~final).withColumn("pos", F.lit(None).cast("long"))]
    if known is not None:
        opened, active = known.where("pos IS NOT NULL"), events.select(*keys).distinct()
        left.append(opened.join(active, keys, "left_anti").select(*columns, "pos"))
        opened = opened.join(active, keys, "left_semi")
        events = events.unionByName(opened.select(*columns, F.lit(False).alias("fresh")))
        first = opened.groupBy(*keys).agg((F.min("pos") - 1).alias("gone"))

    runs = sequence_runs(events, keys, sequences.order, sequences.value, distinct=True)
    if known is not None:
        gone = F.coalesce("gone", F.lit(0))
        runs = runs.join(of_each(first), keys, "left").withColumns({"pos": F.col("pos") + gone, "run_start": F.col("run_start") + gone}).drop("gone")
    runs = reuse(runs)
    released(runs, sequences, pattern).write.parquet(f"{folder}/matches/{attempt}")
    open_from = runs.groupBy(*keys).agg(F.max("run_start").alias("open_from"))
    state = runs.join(of_each(open_from), keys).where("pos >= open_from").select(*columns, "pos")
    for rest in left:
        state = state.unionByName(rest.select(*columns, "pos"))
    state.write.parquet(f"{folder}/state/{attempt}")
    enter(spark, folder, attempt, watermark, n_late)


def _started(rows: DataFrame, folder: str, available_now: bool, take: Callable[[DataFrame, int], None]) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(take).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def device_patterns(
    spark: SparkSession, feed_dir: str, folder: str, pattern: str, sequences: Sequences = DEVICES,
    max_files_per_trigger: int | None = 1, available_now: bool = True,
) -> StreamingQuery:
    """Start a pattern job for every device over the feed landing in ``feed_dir``.

    Rows without a device or value are ignored. Matches, open runs, ledger and
    progress are kept in ``folder``; see :func:`feed_matches`. Read more than one
    landing slot at a time only if rows land with ``wm_before_us``.
    """
    feed = read_feed_stream(spark, feed_dir, max_files_per_trigger).where("device_id IS NOT NULL AND value IS NOT NULL")
    return _started(
        feed.select(*sequences.columns, "wm_before_us"), folder, available_now,
        lambda rows, batch_id: advance(rows.sparkSession, folder, batch_id, rows, sequences, pattern),
    )


def feed_ended(spark: SparkSession, folder: str, pattern: str, sequences: Sequences = DEVICES) -> None:
    """Release the events at the watermark too. Call it once, after the last row of a feed; the job can't go on after it."""
    before = last_attempt(spark, folder)
    if before:
        advance(spark, folder, int(before.split("-")[0]) + 1, None, sequences, pattern, ended=True)


def feed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """All matches of the devices so far."""
    return read_results(spark, folder, "matches", FEED_MATCHES)


def topic_patterns(
    spark: SparkSession, landing_dir: str, folder: str, pattern: str, max_files_per_trigger: int | None = 1, available_now: bool = True
) -> StreamingQuery:
    """Start a pattern job over a live topic, all its partitions being one sequence.

    Landed records carry the number ``batch_no`` of the batch of arrivals that
    brought them, and its time ``batch_start``. Batches land in order of their
    numbers; a micro-batch may read several.
    Copies of a record land in the batch of the first one. Records without a value are ignored.
    """
    schema = "topic string, partition int, offset long, timestamp timestamp, value binary, batch_start timestamp, batch_no int"
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader
    records = reader.parquet(landing_dir).where("value IS NOT NULL").withColumn("value", decode_utf8("value"))
    return _started(
        records.select(*TOPIC.columns), folder, available_now,
        lambda rows, batch_id: advance(rows.sparkSession, folder, batch_id, rows, TOPIC, pattern),
    )


def topic_matches(spark: SparkSession, folder: str, columns: Sequence[str] = ("start_pos", "end_pos")) -> DataFrame:
    """All matches of the topic so far, with the batch of arrivals that released each."""
    schema = ", ".join([*(f"{c} long" for c in columns), "released_seq timestamp", "value string"])
    return read_results(spark, folder, "matches", schema).select(*columns, F.col("released_seq").alias("batch_start"), "value")
