"""Duplicate-free run patterns over event sequences.

Input is the output of :func:`runnel.plans.sequence.sequence_runs`: events
with ``pos``, ``prev_pos`` and ``run_start`` per key. With ``n`` events in a
key, the patterns are these sets of pairs ``(i, j)`` (start, end):

=================  ================================================
all runs           ``run_start(j) <= i <= j``
followed runs      ``run_start(j) <= i < j < n`` (event ``j + 1`` follows)
skip to start      all runs with ``i <= run_start(n)``
skip to middle     followed runs with ``j = i + 1``
bounded runs       all runs with ``j - i + 1 <= L``
longest runs       ``i = run_start(j)`` where ``j = n`` or ``run_start(j + 1) > run_start(j)``
=================  ================================================

Matches that need the events themselves (rendered states, the sequence
numbers at both ends, the following event) are cut out of maximal runs. All
runs that end between two moves of ``run_start`` lie in one maximal run, whose
events are gathered once. The work follows the size of the result: a long run
of one key costs the other keys nothing, and runs of a hot key spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.functions.text import STATES_PREFIX
from runnel.session import reuse

_CHUNK = "_pchunk"
#: Positions of one key that share a task where only neighbours matter.
CHUNK_ROWS = 65_536


def max_run_length(runs: DataFrame) -> int:
    """Length of the longest duplicate-free run (0 for no events)."""
    row = runs.agg(F.max(F.col("pos") - F.col("run_start") + 1).alias("m")).first()
    return int(row["m"] or 0)


def with_neighbours(runs: DataFrame, keys: Sequence[str], column: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``before`` and ``after``: ``column`` of the events at ``pos - 1`` and ``pos + 1``.

    Windows run per key and position chunk; the first and last events of a
    chunk are copied into the chunks beside it.
    """
    chunk = F.floor((F.col("pos") - 1) / F.lit(chunk_rows))
    beside = F.array_distinct(F.array(*(F.floor((F.col("pos") + d) / F.lit(chunk_rows)) for d in (-2, -1, 0))))
    by_chunk = Window.partitionBy(*keys, _CHUNK).orderBy("pos")
    return (
        runs.withColumn(_CHUNK, F.explode(beside))
        .withColumns({"before": F.lag(column).over(by_chunk), "after": F.lead(column).over(by_chunk)})
        .where(F.col(_CHUNK) == chunk)
        .drop(_CHUNK)
    )


def with_events(spans: DataFrame, runs: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``events`` to ``spans``: ``pos`` and ``columns`` of the events from ``run_start`` to ``last``, in order."""
    places = spans.withColumn("pos", F.explode(F.sequence("run_start", "last")))
    events = F.sort_array(F.collect_list(F.struct("pos", *columns))).alias("events")
    # Positions come first: rows are sorted by these columns, and few keys tell them apart.
    of_each_span = ["run_start", *(c for c in spans.columns if c != "run_start")]
    return places.join(runs.select(*keys, "pos", *columns), ["pos", *keys]).groupBy(*of_each_span).agg(events)


def run_ends(runs: DataFrame, keys: Sequence[str], columns: Sequence[str], beyond: int = 0, saved: bool = False) -> DataFrame:
    """One row for each event ``pos`` with the ``events`` of the maximal run it lies in, and ``beyond`` more.

    ``runs`` is read more than once, so it is saved first, unless it is a ``saved`` table already.
    """
    runs = runs if saved else reuse(runs)
    ends = runs.groupBy(*keys, "run_start").agg(F.min("pos").alias("first_end"), F.max("pos").alias("last_end"))
    whole = with_events(ends.withColumn("last", F.col("last_end") + beyond), runs, keys, columns)
    return whole.withColumn("pos", F.explode(F.sequence("first_end", "last_end")))


def _event(at: Column) -> Column:
    """The event at position ``at``; null beyond the last one."""
    return F.get("events", (at - F.col("run_start")).cast("int"))


def _render(value: str, first: Column, last: Column, prefix: str) -> Column:
    """prefix + the values at positions first..last joined with ':'."""
    part = F.slice("events", (first - F.col("run_start") + 1).cast("int"), (last - first + 1).cast("int"))
    return F.concat(F.lit(prefix), F.array_join(part[value], ":"))


def _explode_starts(df: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """One row per start position i in [lo, hi] (no rows when hi < lo)."""
    seq = F.when(hi >= lo, F.sequence(lo, hi))
    return df.withColumn("start_pos", F.explode(seq))


def key_last(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``n`` (number of events) and ``last_run_start`` = run_start(n)."""
    return runs.groupBy(*keys).agg(
        F.max("pos").alias("n"), F.max("run_start").alias("last_run_start")
    )


def all_runs(
    runs: DataFrame,
    keys: Sequence[str],
    *,
    max_len: int | None = None,
    value: str | None = None,
    seq: str | None = None,
    end_ok: str | None = None,
    prefix: str = STATES_PREFIX,
    saved: bool = False,
) -> DataFrame:
    """Every duplicate-free run ``(start_pos, end_pos)``, optionally bounded.

    ``end_ok`` names a boolean column that the last event must have true.

    With ``value`` the run is rendered into ``value``; with ``seq`` the
    ``start_seq`` and ``end_seq`` columns are added. ``length`` is always
    added. ``max_len`` keeps runs no longer than it.
    """
    columns = [c for c in (value, seq, end_ok) if c]
    df = run_ends(runs, keys, columns, saved=saved) if columns else runs
    if end_ok:
        df = df.where(_event(F.col("pos"))[end_ok])
    start, end = F.col("start_pos"), F.col("pos")
    lo = F.col("run_start") if max_len is None else F.greatest(F.col("run_start"), end - F.lit(max_len) + 1)
    out = [*keys, start, end.alias("end_pos")]
    if seq:
        out += [_event(start)[seq].alias("start_seq"), _event(end)[seq].alias("end_seq")]
    out.append((end - start + 1).alias("length"))
    if value:
        out.append(_render(value, start, end, prefix).alias("value"))
    return _explode_starts(df, lo, end).select(*out)


def followed_runs(
    runs: DataFrame,
    keys: Sequence[str],
    *,
    value: str | None = None,
    seq: str | None = None,
    only_first_state: bool = False,
    next_ok: str | None = None,
    prefix: str = STATES_PREFIX,
    saved: bool = False,
) -> DataFrame:
    """Runs of two or more events that a further event of the key follows.

    Pairs ``run_start(j) <= i < j < n``. ``next_ok`` names a boolean column the
    following event must have true (for instance: it is final). With
    ``seq``: ``start_seq``, ``end_seq`` and ``next_seq``. With ``value``: the
    rendered states ``i..j``, or only state ``i`` when ``only_first_state``.
    """
    start, end = F.col("start_pos"), F.col("pos")
    df = run_ends(runs, keys, [c for c in (value, seq, next_ok) if c], beyond=1, saved=saved)
    df = df.where(_event(end + 1)[next_ok] if next_ok else _event(end + 1).isNotNull())
    out = [*keys, start, end.alias("end_pos")]
    if seq:
        out += [_event(at)[seq].alias(name) for at, name in ((start, "start_seq"), (end, "end_seq"), (end + 1, "next_seq"))]
    out.append((end - start + 1).alias("length"))
    if value:
        out.append(_render(value, start, start if only_first_state else end, prefix).alias("value"))
    return _explode_starts(df, F.col("run_start"), end - 1).select(*out)


def skip_to_middle_runs(runs: DataFrame, keys: Sequence[str], seq: str = "pos") -> DataFrame:
    """The shortest followed runs, ``j = i + 1``, with ``seq`` of both events and of the following one."""
    near = with_neighbours(runs, keys, seq).where("after IS NOT NULL AND run_start < pos")
    return near.select(
        *keys,
        (F.col("pos") - 1).alias("start_pos"),
        F.col("pos").alias("end_pos"),
        F.col("before").alias("start_seq"),
        F.col(seq).alias("end_seq"),
        F.col("after").alias("next_seq"),
        F.lit(2).cast("long").alias("length"),
    )


def skip_to_start_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All runs whose start is at most the key's final run start.

    The per-key table joins back on the key; adaptive execution broadcasts
    it when small and splits a skewed key's partition.
    """
    keys = list(keys)
    last = key_last(runs, keys).select(*keys, "last_run_start")
    df = runs.join(last, keys)
    df = _explode_starts(df, F.col("run_start"), F.least(F.col("pos"), F.col("last_run_start")))
    return df.select(
        *keys,
        "start_pos",
        F.col("pos").alias("end_pos"),
        (F.col("pos") - F.col("start_pos") + 1).alias("length"),
    )


def held_back_runs(
    runs: DataFrame, keys: Sequence[str], *, value: str, seq: str, ok: str | None = None, prefix: str = STATES_PREFIX, saved: bool = False
) -> DataFrame:
    """All runs, each with the event that releases it: the first from its end on with no earlier run open.

    A run ``(i, j)`` waits for the first ``t >= j`` with ``run_start(t) >= i`` and
    has no row without one. So an event releases the run that begins at its own
    ``run_start``, and if it closes the run open before it, all that lie in that
    one and begin no later than its ``run_start``. Returns ``start_pos``,
    ``end_pos``, ``released_pos``, ``released_seq`` (``seq`` of that event) and the
    rendered ``value``. ``ok`` names a boolean column that the event must have true.
    """
    runs = runs if saved else reuse(runs)
    ends = runs.groupBy(*keys, "run_start").agg(F.min("pos").alias("first_end"), F.max("pos").alias("last_end"))
    columns = [value, seq, *([ok] if ok else [])]
    df = with_events(ends.withColumn("last", F.col("last_end") + 1), runs.withColumn("from", F.col("run_start")), keys, [*columns, "from"])
    pair = lambda i, j, t: F.struct(i.alias("start_pos"), j.alias("end_pos"), t.alias("released_pos"))
    own = F.transform(F.sequence("first_end", "last_end"), lambda t: pair(F.col("run_start"), t, t))
    closing = F.col("last_end") + 1
    lowest, highest = F.col("run_start") + 1, F.when(_event(closing).isNotNull(), F.least(_event(closing)["from"], F.col("last_end")))
    inner = F.transform(
        F.sequence(lowest, highest), lambda i: F.transform(F.sequence(i, F.col("last_end")), lambda j: pair(i, j, closing))
    )
    released = F.concat(own, F.when(highest >= lowest, F.flatten(inner)).otherwise(F.slice(own, 1, 0)))
    df = df.select(*keys, "run_start", "events", F.explode(released).alias("r")).select(*keys, "run_start", "events", "r.*")
    by = _event(F.col("released_pos"))
    return (df.where(by[ok]) if ok else df).select(
        *keys, "start_pos", "end_pos", "released_pos", by[seq].alias("released_seq"),
        _render(value, F.col("start_pos"), F.col("end_pos"), prefix).alias("value"),
    )


def longest_runs(
    runs: DataFrame, keys: Sequence[str], *, value: str | None = None, separator_prefix: str = "", chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """The maximal runs: ``(run_start(j), j)`` where the next event starts a later run.

    Adds ``start_pos``, ``end_pos``, ``length``, ``is_last`` (j = n) and,
    with ``value``, the run's values joined by ':' after ``separator_prefix``.
    """
    runs = reuse(runs) if value else runs
    ends = with_neighbours(runs, keys, "run_start", chunk_rows).where("after IS NULL OR after > run_start")
    df = ends.select(*keys, "run_start", F.col("pos").alias("last"), F.col("after").isNull().alias("is_last"))
    start, end = F.col("run_start"), F.col("last")
    out = [*keys, start.alias("start_pos"), end.alias("end_pos"), (end - start + 1).alias("length"), "is_last"]
    if value:
        df = with_events(df, runs, keys, [value])
        out.append(_render(value, start, end, separator_prefix).alias("value"))
    return df.select(*out)


def repeat_events(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Events whose value already occurs in the run open before them.

    ``prev_pos(j) >= run_start(j - 1)`` for ``j > 1``; since ``run_start`` only
    moves when that happens, this is ``run_start(j) > run_start(j - 1)``,
    which is ``prev_pos(j) > 0 and prev_pos(j) + 1 == run_start(j)``.
    """
    cond = (F.col("pos") > 1) & (F.col("prev_pos") > 0) & (F.col("prev_pos") + 1 == F.col("run_start"))
    return runs.filter(cond)


def match_counts(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: how many matches each pattern variant yields, and the longest run.

    ``n_events``, ``n_distinct_runs``, ``n_followed_runs``, ``n_skip_to_start``,
    ``n_skip_to_middle``, ``max_run``. Two aggregations with a join of the
    per-key totals in between; both aggregations combine map-side.
    """
    keys = list(keys)
    last = key_last(runs, keys)
    df = runs.join(last, keys)
    j, rs, n, r = F.col("pos"), F.col("run_start"), F.col("n"), F.col("last_run_start")
    return df.groupBy(*keys).agg(
        F.max("n").cast("long").alias("n_events"),
        F.sum(j - rs + 1).cast("long").alias("n_distinct_runs"),
        F.sum(F.when(j < n, j - rs).otherwise(0)).cast("long").alias("n_followed_runs"),
        F.sum(F.least(j, r) - rs + 1).cast("long").alias("n_skip_to_start"),
        F.sum(F.when((j < n) & (j >= 2) & (rs <= j - 1), 1).otherwise(0)).cast("long").alias("n_skip_to_middle"),
        F.max(j - rs + 1).cast("long").alias("max_run"),
    )
