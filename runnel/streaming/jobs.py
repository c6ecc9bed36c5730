"""Streaming versions of the window jobs, with progress saved in a checkpoint.

Each job reads landing folders as file streams, writes an output folder
(Parquet file sink, exactly once through its commit log) and keeps its
offsets and state under ``checkpoint``. Starting a job again with the same
checkpoint resumes where it stopped: closed windows are written once across any number of stops and restarts.

The ``run_*`` functions process what has landed and return, which is how
a scheduled job or a test drives them; the ``*_stream`` functions return
the running query.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from runnel.functions.time import epoch_window_start, window_end
from runnel.sources.feed import read_feed_stream, window_is_late
from runnel.sources.literals import SEED_SCHEMA

STAMPED_SEED_SCHEMA = T.StructType([*SEED_SCHEMA.fields, T.StructField("ts", T.TimestampType())])


# Judge late rows by the watermark of the current batch. These jobs have one
# stateful operator. By default Spark drops input rows against the previous
# batch's watermark (so chains of stateful operators line up) while closing
# state with the current one; with a single operator that lets a row into a
# window that closes in the same batch. One watermark for both makes a row
# late exactly when its window was closed by the batch before it.
SINGLE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


@contextmanager
def query_conf(spark: SparkSession, state_partitions: int | None = None):
    """Settings for the query started inside the block only.

    A streaming query copies the session's settings when it starts, so they
    are set around ``start()`` and restored afterwards. ``state_partitions``
    fixes the number of state partitions of a new checkpoint (a restarted
    query keeps the number its checkpoint recorded).
    """
    settings = dict(SINGLE_WATERMARK)
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _start(spark: SparkSession, out: DataFrame, output_dir: str, checkpoint: str, available_now: bool, state_partitions: int | None) -> StreamingQuery:
    """Append ``out`` to a Parquet folder with a checkpoint."""
    writer = (
        out.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with query_conf(spark, state_partitions):
        return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stage_literals(spark: SparkSession, literals: DataFrame, folder: str, stamp=None) -> None:
    """Write a literal list once into ``folder`` for a job's literal stream.

    ``stamp`` (a Column) adds a ``ts`` column, for jobs that window literals.
    """
    df = literals.select(*[f.name for f in SEED_SCHEMA.fields])
    if stamp is not None:
        df = df.withColumn("ts", stamp)
    df.coalesce(1).write.mode("errorifexists").parquet(folder)


def rows_in_time(feed: DataFrame, seconds: int) -> DataFrame:
    """Feed rows whose window was still open before their landing slot.

    Rows that landed with ``wm_before_us`` are judged by it, so a micro-batch
    may read any number of slots. Rows without it all stay: there Spark's own
    watermark decides, which is right if every micro-batch is one slot.
    """
    end = window_end(epoch_window_start("ts", seconds), seconds)
    return feed.filter(~window_is_late(end))


def window_concat_frame(items: DataFrame, seconds: int, delay_seconds: float) -> DataFrame:
    """Streaming window concatenation over ``ts, _kind, pos, seq, value`` items.

    The watermark follows the union of feed rows and literals, so the
    finished literal source does not hold it back. Items are gathered per
    window as a set (identical redelivered copies collapse) and joined in
    (ts, literals first, pos, seq) order when the window closes.
    """
    delay = f"{int(round(delay_seconds * 1000))} milliseconds"
    agg = (
        items.withWatermark("ts", delay)
        .groupBy(F.window("ts", f"{seconds} seconds"))
        .agg(F.collect_set(F.struct("ts", "_kind", "pos", "seq", "value")).alias("items"))
    )
    ordered = F.array_sort("items")
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.size("items").cast("long").alias("n_items"),
        F.array_join(F.transform(ordered, lambda x: x["value"]), "").alias("value"),
    )


def window_concat_stream(
    spark: SparkSession,
    feed_dir: str,
    literal_dir: str,
    output_dir: str,
    checkpoint: str,
    seconds: int = 10,
    delay_seconds: float = 0.0,
    available_now: bool = True,
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Start the unkeyed window job over the feed landing in ``feed_dir``.

    ``literal_dir`` holds the job's literal list staged with a ``ts`` (see
    :func:`first_batch_stamp`). Closed windows are appended once. Read more
    than one file at a time only if rows land with ``wm_before_us``.
    """
    feed = read_feed_stream(spark, feed_dir, max_files_per_trigger).filter(F.col("value").isNotNull())
    feed_items = rows_in_time(feed, seconds).select(
        "ts", F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("pos"), "seq", "value"
    )
    lits = (
        spark.readStream.schema(STAMPED_SEED_SCHEMA)
        .parquet(literal_dir)
        .select("ts", F.lit(0).alias("_kind"), F.col("pos").cast("int").alias("pos"), F.lit(None).cast("long").alias("seq"), "value")
    )
    out = window_concat_frame(feed_items.unionByName(lits), seconds, delay_seconds)
    return _start(spark, out, output_dir, checkpoint, available_now, state_partitions)


def first_batch_stamp(spark: SparkSession, first_batch_path: str):
    """The smallest ``ts`` with a value in the first landing file, as a literal column."""
    from runnel.sources.feed import read_feed

    row = read_feed(spark, first_batch_path).filter(F.col("value").isNotNull()).agg(F.min("ts")).first()
    return F.lit(row[0]).cast("timestamp")


def run_window_concat(spark: SparkSession, *args, **kwargs) -> None:
    """Run :func:`window_concat_stream` until everything landed so far is processed."""
    _finish(window_concat_stream(spark, *args, available_now=True, **kwargs))


def window_counts_frame(feed: DataFrame, seconds: int, delay_seconds: float) -> DataFrame:
    """Streaming count of distinct feed rows per window, each window once when it closes.

    The ids seen in a window are kept in state until it closes, spread over
    all tasks, so redelivered copies count once and no task holds a whole window.
    """
    delay = f"{int(round(delay_seconds * 1000))} milliseconds"
    rows = rows_in_time(feed, seconds).withWatermark("ts", delay)
    distinct = rows.select(F.window("ts", f"{seconds} seconds").alias("window"), "seq").dropDuplicates(["window", "seq"])
    return distinct.groupBy("window").agg(F.count(F.lit(1)).alias("n_events")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_events"
    )


def window_counts_stream(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    checkpoint: str,
    seconds: int = 3600,
    delay_seconds: float = 0.0,
    available_now: bool = True,
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Start counting the rows of the feed landing in ``feed_dir`` per window of event time.

    As in :func:`window_concat_stream`, reading more than one file at a time
    needs rows that land with ``wm_before_us``.
    """
    feed = read_feed_stream(spark, feed_dir, max_files_per_trigger)
    return _start(spark, window_counts_frame(feed, seconds, delay_seconds), output_dir, checkpoint, available_now, state_partitions)


def run_window_counts(spark: SparkSession, *args, **kwargs) -> None:
    """Run :func:`window_counts_stream` until everything landed so far is processed."""
    _finish(window_counts_stream(spark, *args, available_now=True, **kwargs))


def landing_files(folder: str) -> list[str]:
    """Parquet files of a landing folder in name order."""
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
