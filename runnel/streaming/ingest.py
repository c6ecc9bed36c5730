"""Streaming ingest of the status feed: one row per ``seq`` with a late flag.

The feed lands one file per slot. Each ``seq`` is emitted once, the first
time it arrives (the state remembers it, so a redelivered copy in a later
batch is dropped), with ``late`` set when its ``ts`` is below the watermark
the batch runs with, which is the watermark after the previous batch. No
timeout is set, so Spark hands late rows to the function instead of
dropping them; the state per ``seq`` is one flag.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runnel.sources.feed import read_feed_stream
from runnel.streaming.jobs import _finish, _start

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("late", T.BooleanType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("seen", T.BooleanType())])


def _flag(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        for _ in pdfs:
            pass
        return
    wm = pd.Timestamp(state.getCurrentWatermarkMs(), unit="ms", tz="UTC")
    for pdf in pdfs:
        if pdf.empty:
            continue
        row = pdf.iloc[[0]].copy()
        ts = pd.to_datetime(row["ts"], utc=True)
        row["late"] = (ts < wm).to_numpy() if wm.value > 0 else False
        state.update((True,))
        yield row[[f.name for f in OUTPUT_SCHEMA.fields]]
        return


def ingest_frame(feed: DataFrame, delay_seconds: float = 600.0) -> DataFrame:
    """Distinct feed rows of a stream, each flagged late or not as it arrives."""
    delay = f"{int(round(delay_seconds * 1000))} milliseconds"
    rows = feed.withWatermark("ts", delay).select("seq", "device_id", "ts", "value", "batch_no")
    return rows.groupBy("seq").applyInPandasWithState(
        _flag, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def ingest_stream(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    checkpoint: str,
    delay_seconds: float = 600.0,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the ingest: feed files in, flagged distinct rows appended to ``output_dir``."""
    out = ingest_frame(read_feed_stream(spark, feed_dir, 1), delay_seconds)
    return _start(spark, out, output_dir, checkpoint, available_now, state_partitions)


def run_ingest(spark: SparkSession, *args, **kwargs) -> None:
    """Run :func:`ingest_stream` until everything landed so far is processed."""
    _finish(ingest_stream(spark, *args, available_now=True, **kwargs))
