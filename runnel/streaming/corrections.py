"""Correcting the windows from which the window job dropped late rows.

The job drops a row whose window an earlier landing slot has closed. A second
stream over the same landing folder keeps those rows. Each window they belong
to is then put together again from everything that has landed. Corrections are a
table of versions beside the job's output. Readers take a window from the newest
version if it is there, else from the output, whose files never change while they
are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.functions.time import epoch_window_start, window_end
from runnel.operators.windows import window_concat
from runnel.sources.feed import distinct_events, read_feed, read_feed_stream, window_is_late
from runnel.sources.versions import read_newest, write_next
from runnel.streaming.jobs import STAMPED_SEED_SCHEMA

LATE = "seq long, ts timestamp, value string, batch_no int"
WINDOWS = "window_start timestamp, window_end timestamp, n_items long, value string"


def late_rows_stream(
    spark: SparkSession, feed_dir: str, output_dir: str, checkpoint: str, seconds: int = 10, available_now: bool = True
) -> StreamingQuery:
    """Start keeping the rows that the window job drops. They must land with ``wm_before_us``."""
    end = window_end(epoch_window_start("ts", seconds), seconds)
    late = read_feed_stream(spark, feed_dir, None).where(F.col("value").isNotNull() & window_is_late(end))
    writer = late.select("seq", "ts", "value", "batch_no").writeStream.option("path", output_dir).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def late_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The dropped rows, each once."""
    return spark.read.schema(LATE).parquet(output_dir).distinct()


def late_rows_per_slot(spark: SparkSession, output_dir: str) -> DataFrame:
    """How many rows of each landing slot the window job has dropped."""
    return late_rows(spark, output_dir).groupBy("batch_no").agg(F.count("*").alias("n_dropped"))


def corrected_windows(written: DataFrame, late: DataFrame, feed: DataFrame, literals: DataFrame, seconds: int = 10) -> DataFrame:
    """Every window of ``late`` in full: ``window_start, window_end, n_written, n_late, value``.

    ``written`` is the job's output, ``feed`` all that has landed and
    ``literals`` the job's stamped literal messages. ``n_written`` is 0 for a
    window that the job never wrote.
    """
    windowed = lambda rows: rows.withColumn("window_start", epoch_window_start("ts", seconds))
    counts = windowed(late).groupBy("window_start").agg(F.count("*").alias("n_late"))
    events = distinct_events(feed.where("value IS NOT NULL"), ("ts", "value")).select("ts", F.lit(1).alias("kind"), "seq", "value")
    items = events.unionByName(literals.select("ts", F.lit(0).alias("kind"), "pos", "value"), allowMissingColumns=True)
    touched = windowed(items).join(counts, "window_start", "left_semi").drop("window_start")
    whole = window_concat(touched, "ts", seconds, ["ts", "kind", "pos", "seq"])
    before = written.select("window_start", F.col("n_items").alias("n_written"))
    return whole.join(counts, "window_start").join(before, "window_start", "left").select(
        "window_start", "window_end", F.coalesce("n_written", F.lit(0)).cast("long").alias("n_written"), "n_late", "value"
    )


def correct_output(spark: SparkSession, feed_dir: str, literal_dir: str, output_dir: str, late_dir: str, path: str, seconds: int = 10) -> DataFrame:
    """Write the next version of the corrections at ``path`` and return it."""
    literals = spark.read.schema(STAMPED_SEED_SCHEMA).parquet(literal_dir)
    written = spark.read.schema(WINDOWS).parquet(output_dir)
    return write_next(spark, path, corrected_windows(written, late_rows(spark, late_dir), read_feed(spark, feed_dir), literals, seconds))


def read_corrected(spark: SparkSession, output_dir: str, path: str) -> DataFrame:
    """The job's output with the newest corrections in place: ``window_start, window_end, value``."""
    columns = ["window_start", "window_end", "value"]
    written, corrected = spark.read.schema(WINDOWS).parquet(output_dir).select(*columns), read_newest(spark, path)
    if corrected is None:
        return written
    return written.join(corrected, "window_start", "left_anti").unionByName(corrected.select(*columns))
