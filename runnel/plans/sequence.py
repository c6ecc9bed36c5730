"""Positions and duplicate-free runs over ordered event sequences.

For the values ``v[1..n]`` of one sequence (one key, in a total order):

* ``pos`` numbers the events 1..n;
* ``prev_pos(j)`` is the last earlier position holding the same value, or 0;
* ``run_start(j) = 1 + max(prev_pos(1..j))``, so the slice ``v[i..j]`` is
  duplicate-free exactly when ``i >= run_start(j)``.

Every duplicate-free run pattern (all runs, runs that another event
follows, the longest runs, ...) is a filter over ``(i, j)`` pairs defined by
these three columns, so no automaton is needed.

How it scales
-------------
A window partitioned by the sequence key alone would put a hot key (one
device or one unkeyed topic holding a third of all rows) into one task. So
events are first range-partitioned by key and full order, and the number of
its partition becomes each event's slice. Any number of hot keys and any
burst of equal timestamps spreads over slices of about equal size. Positions
within ``(key, slice)`` are computed once, behind a single hash exchange, and
saved, since every later step must see the same slices. What a slice needs
from the slices before it is small and comes from summaries of the saved rows:

* ``before``: the number of events in earlier slices;
* for each value, its last position in an earlier slice, needed only by
  the first occurrence of the value within the slice;
* ``carry``, the largest ``prev_pos`` of any earlier slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.session import reuse

SLICE = "_slice"
#: Events of a slice, about, and the least number of slices.
SLICE_ROWS, LEAST_SLICES = 250_000, 8
_GLOBAL_KEY = "_sequence_key"


def _unbounded(*keys: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def in_slices(df: DataFrame, keys: list[str], order: list[str], slices: int | None, distinct: bool) -> DataFrame:
    """Events with ``_slice`` and ``_at``, their position within key and slice.

    Slices grow with key and order and hold about as many events everywhere.
    Their number follows from the count of the events, not from their size in a
    shuffle: repeated texts are small there, but not in the memory of a task.
    Rows equal in key and order share a slice, so ``distinct`` can remove
    copies inside the exchange by key and slice.
    """
    slices = slices or max(LEAST_SLICES, df.count() // SLICE_ROWS)
    x = df.repartitionByRange(slices, *keys, *order).withColumn(SLICE, F.spark_partition_id()).repartition(slices, *keys, SLICE)
    return (x.distinct() if distinct else x).withColumn("_at", F.row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*order)))


def _events_before(x: DataFrame, keys: list[str]) -> DataFrame:
    """``_before``: how many events of the key earlier slices hold."""
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = x.groupBy(*keys, SLICE).agg(F.max("_at").alias("_size"))
    return sizes.select(*keys, SLICE, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))


def sequence_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str = "value",
    *,
    slices: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``pos``, ``prev_pos`` and ``run_start`` (all bigint) per key.

    ``keys`` names the columns that identify a sequence (empty: one global
    sequence); they must not be null. ``order`` must be a total order within
    a key. ``slices`` defaults to one for every ``SLICE_ROWS`` events. ``value`` is
    compared exactly and must not be null. With ``distinct`` identical rows
    (redelivered copies) count once; they are removed inside the same
    exchange the window functions use, so deduplication costs no extra
    shuffle.
    """
    keys, order, columns = list(keys), list(order), df.columns
    if not keys:
        df, keys = df.withColumn(_GLOBAL_KEY, F.lit(0)), [_GLOBAL_KEY]
    same_value = Window.partitionBy(value, *keys, SLICE).orderBy("_at")
    x = reuse(in_slices(df, keys, order, slices, distinct).withColumn("_prev", F.lag("_at").over(same_value)))

    # Summaries: a row for each key and slice, and for each value in them that earlier slices have too.
    before = _events_before(x, keys)
    last = x.groupBy(*keys, SLICE, value).agg(F.max("_at").alias("_last"), F.max("_prev").alias("_repeat")).join(before, [*keys, SLICE])
    met = F.lag(F.col("_before") + F.col("_last")).over(Window.partitionBy(*keys, value).orderBy(SLICE))
    last = reuse(last.select(*keys, SLICE, value, "_before", (F.col("_before") + F.col("_repeat")).alias("_repeat"), met.alias("_met")))
    by_slice = last.groupBy(*keys, SLICE, "_before").agg(F.greatest(F.max("_repeat"), F.max("_met")).alias("_most"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slices_known = by_slice.select(*keys, SLICE, "_before", F.coalesce(F.max("_most").over(earlier), F.lit(0)).alias("_carry"))
    met_before = last.where("_met IS NOT NULL").select(*keys, SLICE, value, "_met")

    y = x.join(slices_known, [*keys, SLICE]).join(met_before, [*keys, SLICE, value], "left")
    prev = F.coalesce(F.col("_before") + F.col("_prev"), "_met", F.lit(0)).cast("long")
    y = y.withColumns({"pos": (F.col("_before") + F.col("_at")).cast("long"), "prev_pos": prev})
    run_start = F.greatest("_carry", F.max("prev_pos").over(_unbounded(*keys, SLICE, order=["_at"]))) + 1
    return y.select(*columns, "pos", "prev_pos", run_start.cast("long").alias("run_start"))


def sequence_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    slices: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``pos`` (1..n per key, bigint) in the given total order.

    Uses the same slices as :func:`sequence_runs`, so one key never
    lands in a single task; null values are allowed here. ``distinct``
    removes identical rows inside the engine's exchange.
    """
    keys, order, columns = list(keys), list(order), df.columns
    if not keys:
        df, keys = df.withColumn(_GLOBAL_KEY, F.lit(0)), [_GLOBAL_KEY]
    x = reuse(in_slices(df, keys, order, slices, distinct))
    y = x.join(_events_before(x, keys), [*keys, SLICE])
    return y.select(*columns, (F.col("_before") + F.col("_at")).cast("long").alias("pos"))
