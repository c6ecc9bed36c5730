"""Time expressions: epoch-aligned tumbling windows and UTC calendar days.

Both are computed from microseconds since the epoch, so they do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_US_PER_SECOND = 1_000_000
_US_PER_DAY = 86_400 * _US_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_window_start(ts: str | Column, seconds: int) -> Column:
    """Start of the window [start, start + seconds) holding ``ts``.

    ``start`` is a multiple of ``seconds`` since 1970-01-01 UTC.
    """
    size = seconds * _US_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def window_end(start: str | Column, seconds: int) -> Column:
    """End of the window starting at ``start``."""
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(seconds * _US_PER_SECOND))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of ``ts`` in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_US_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def stamp_ingestion_time(df: DataFrame, source_col: str = "timestamp", wall_clock: bool = False, name: str = "ingested_at") -> DataFrame:
    """Add ``name``, the time each row was taken in.

    By default the source's own timestamp column (a topic record's append or
    create time), which replays the same way every time. With ``wall_clock``
    the current time instead, as a job stamping records when it reads them
    does; Spark fixes it once per query or micro-batch, so it cannot order
    rows within one.
    """
    stamp = F.current_timestamp() if wall_clock else F.col(source_col)
    return df.withColumn(name, stamp)
