"""The decoded status feed: rows landing as one file per micro-batch.

Rows carry the sender's ``seq``; a redelivered row repeats its ``seq`` and
is an exact copy, so :func:`distinct_events` keeps one. ``batch_no`` is the
landing slot. The watermark after batch ``b`` is the largest ``ts`` seen in
batches up to ``b`` minus a delay; before the first batch it is minus
infinity. A row of batch ``b`` is judged against the watermark after batch
``b - 1``, which is what Structured Streaming does when the batches are
read in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Rows may land with the watermark before their slot (see with_watermark_before);
# it reads as null from files without it.
LANDED_FEED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("wm_before_us", T.LongType())])

_US = 1_000_000


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files with the fixed feed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Read feed files as they land, by default one file per micro-batch."""
    reader = spark.readStream.schema(LANDED_FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


EVENT_COLUMNS = ("seq", "device_id", "ts", "value", "batch_no")


def distinct_events(feed: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``seq``, with ``seq`` and ``columns`` (all columns when None).

    Redelivered copies are identical in every column, so distinct rows are
    distinct events: a hash aggregation that combines map-side and reads
    only the projected columns.
    """
    if columns is None:
        return feed.distinct()
    return feed.select(*dict.fromkeys(("seq", *columns))).distinct()


def keyed_events(feed: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Distinct events that have both a device and a value."""
    return distinct_events(feed.filter(F.col("device_id").isNotNull() & F.col("value").isNotNull()), columns)


def batch_watermarks(feed: DataFrame, delay_seconds: float) -> DataFrame:
    """Per ``batch_no``: ``wm_before_us``, the watermark after the previous batch.

    In microseconds since the epoch; null before the first batch (minus
    infinity). One row per landing slot, so the result is small and the
    running maximum over it runs in one task.
    """
    per_batch = feed.groupBy("batch_no").agg(F.max(F.unix_micros("ts")).alias("_max_us"))
    w = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    delay_us = int(round(delay_seconds * _US))
    return per_batch.select(
        "batch_no", (F.max("_max_us").over(w) - F.lit(delay_us)).alias("wm_before_us")
    )


def with_watermark_before(feed: DataFrame, delay_seconds: float, basis: DataFrame | None = None) -> DataFrame:
    """Attach ``wm_before_us`` (see :func:`batch_watermarks`) to every row.

    ``basis`` is the frame whose rows move the watermark (default ``feed``).
    The per-batch table is one row per landing slot, so it is broadcast.
    """
    wm = batch_watermarks(feed if basis is None else basis, delay_seconds)
    return feed.join(F.broadcast(wm), "batch_no", "left")


def is_late(ts: str | Column, wm_before_us: str | Column = "wm_before_us") -> Column:
    """True when ``ts`` is below the watermark of the previous batch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    wm = F.col(wm_before_us) if isinstance(wm_before_us, str) else wm_before_us
    return F.coalesce(F.unix_micros(ts) < wm, F.lit(False))


def window_is_late(window_end: str | Column, wm_before_us: str | Column = "wm_before_us") -> Column:
    """True when a window ending at ``window_end`` was closed by the previous batch."""
    end = F.col(window_end) if isinstance(window_end, str) else window_end
    wm = F.col(wm_before_us) if isinstance(wm_before_us, str) else wm_before_us
    return F.coalesce(F.unix_micros(end) <= wm, F.lit(False))

