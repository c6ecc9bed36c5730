"""Reports over the decoded status feed: per-device run patterns, windows and
watermark behaviour.

Device sequences are the feed's events with a device and a value,
redelivered copies (same ``seq``) once, ordered by ``ts`` then ``seq``.
Values compare exactly: case, white space and code points matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.text import upper_text
from runnel.functions.time import epoch_window_start, utc_day, window_end
from runnel.operators import groups as G
from runnel.operators import patterns as P
from runnel.operators.windows import distinct_concat_aggs, rollup_concat, window_concat
from runnel.plans.sequence import sequence_positions, sequence_runs
from runnel.sources.feed import EVENT_COLUMNS, distinct_events, is_late, window_is_late, with_watermark_before
from runnel.sources.literals import job_literals
from runnel.sources.tables import read_table

DEVICE = ["device_id"]
DEVICE_ORDER = ["ts", "seq"]
PATTERN_DELAY_SECONDS = 600.0


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "status_events")


def device_runs(spark: SparkSession, tables_dir: str, **tuning) -> DataFrame:
    """Keyed events with ``pos``, ``prev_pos`` and ``run_start`` per device."""
    ev = _feed(spark, tables_dir).filter(F.col("device_id").isNotNull() & F.col("value").isNotNull())
    return sequence_runs(ev.select("seq", "device_id", "ts", "value"), DEVICE, DEVICE_ORDER, "value", distinct=True, **tuning)


# ---------------------------------------------------------------- ingest


def status_feed_ingest(spark: SparkSession, tables_dir: str, delay_seconds: float = PATTERN_DELAY_SECONDS) -> DataFrame:
    """Distinct feed rows with a flag for rows below the previous batch's watermark."""
    return flag_late_rows(distinct_events(_feed(spark, tables_dir), EVENT_COLUMNS), delay_seconds)


def flag_late_rows(rows: DataFrame, delay_seconds: float = PATTERN_DELAY_SECONDS) -> DataFrame:
    """Distinct feed rows with ``late``: ts below the watermark of the previous batch."""
    flagged = with_watermark_before(rows, delay_seconds)
    return flagged.select("seq", "device_id", "ts", "value", "batch_no", is_late("ts").alias("late"))


def write_ingested(ingested: DataFrame, table_path: str, report_path: str) -> None:
    """Write ingested rows as a table partitioned by batch, and the late rows per batch."""
    ingested.write.mode("errorifexists").partitionBy("batch_no").parquet(table_path)
    late_rows_per_batch(ingested).write.mode("errorifexists").parquet(report_path)


def late_rows_per_batch(ingested: DataFrame) -> DataFrame:
    """Late rows per batch of an ingested feed (for reporting)."""
    return ingested.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.sum(F.col("late").cast("int")).cast("long").alias("n_late")
    )


def feed_late_rows_per_batch(
    spark: SparkSession, tables_dir: str, delay_seconds: float = PATTERN_DELAY_SECONDS
) -> DataFrame:
    """Per landing slot: distinct rows and rows below the previous batch's watermark."""
    return late_rows_per_batch(status_feed_ingest(spark, tables_dir, delay_seconds))


def uppercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct feed message upper-cased (full Unicode mapping)."""
    return distinct_events(_feed(spark, tables_dir), ("value",)).select("seq", upper_text("value").alias("value"))


# ---------------------------------------------------------------- patterns


def run_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, last earlier equal position and run start of every device event."""
    return device_runs(spark, tables_dir).select("seq", "device_id", "pos", "prev_pos", "run_start")


def repeat_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that repeat a value of the run open before them."""
    return P.repeat_events(device_runs(spark, tables_dir), DEVICE).select("seq", "device_id", "pos", "prev_pos")


def distinct_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every duplicate-free run of each device, with the seq at both ends."""
    return P.all_runs(device_runs(spark, tables_dir), DEVICE, seq="seq").select(
        "device_id", "start_pos", "end_pos", "start_seq", "end_seq", "length"
    )


def followed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of two or more events that a further event of the device follows."""
    return P.followed_runs(device_runs(spark, tables_dir), DEVICE, seq="seq").select(
        "device_id", "start_pos", "end_pos", "start_seq", "end_seq", "next_seq", "length"
    )


def skip_to_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that start no later than the device's final run start."""
    return P.skip_to_start_runs(device_runs(spark, tables_dir), DEVICE)


def skip_to_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest followed run from each start event."""
    return P.skip_to_middle_runs(device_runs(spark, tables_dir), DEVICE, seq="seq").select(
        "device_id", "start_pos", "end_pos", "start_seq", "end_seq"
    )


def longest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the maximal duplicate-free runs of each device."""
    return P.longest_runs(device_runs(spark, tables_dir), DEVICE, value="value").select(
        "device_id", "start_pos", "end_pos", "length", "value"
    )


def run_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and length: how many maximal duplicate-free runs have that length.

    The longest length bounds what the pattern jobs gather in one row.
    """
    longest = P.longest_runs(device_runs(spark, tables_dir), DEVICE)
    return longest.groupBy("device_id", "length").agg(F.count(F.lit(1)).cast("long").alias("n_runs"))


def run_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each sequence of statuses recurs among the longest runs, and on how many devices."""
    by_device = longest_runs(spark, tables_dir).groupBy("value", "device_id").agg(F.count("*").alias("n"))
    return by_device.groupBy("value").agg(F.sum("n").alias("n_runs"), F.count("*").alias("n_devices"))


def status_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken stretch of equal statuses of a device, with the time of the event that ends it.

    The events that begin a stretch are numbered, so that the next one is found
    among neighbours and a busy device spreads over tasks.
    """
    runs = device_runs(spark, tables_dir)
    begins = runs.where("prev_pos = 0 OR prev_pos < pos - 1").select("device_id", "seq", "value", F.struct(F.col("pos").alias("at"), "ts").alias("begin"))
    following = P.with_neighbours(sequence_positions(begins, DEVICE, ["begin"]), DEVICE, "begin")
    last = P.key_last(runs, DEVICE).select("device_id", "n")
    return following.join(last, DEVICE).select(
        "device_id",
        F.col("seq").alias("start_seq"),
        "value",
        (F.coalesce("after.at", F.col("n") + 1) - F.col("begin.at")).alias("n_events"),
        F.col("begin.ts").alias("started_at"),
        F.col("after.ts").alias("ended_at"),
    )


def late_records_per_window(
    spark: SparkSession, tables_dir: str, seconds: int = 10, delay_seconds: float = PATTERN_DELAY_SECONDS
) -> DataFrame:
    """Late feed rows per window and landing slot, and how many of them found their window closed."""
    rows = with_watermark_before(distinct_events(_feed(spark, tables_dir), ("ts", "value", "batch_no")), delay_seconds)
    rows = rows.where(is_late("ts")).withColumn("window_start", epoch_window_start("ts", seconds))
    dropped = F.col("value").isNotNull() & window_is_late(window_end("window_start", seconds))
    return rows.groupBy("window_start", "batch_no").agg(F.count("*").alias("n_late"), F.count_if(dropped).alias("n_dropped"))


def bounded_distinct_runs(spark: SparkSession, tables_dir: str, max_len: int = 5) -> DataFrame:
    """Duplicate-free runs no longer than ``max_len``."""
    return P.all_runs(device_runs(spark, tables_dir), DEVICE, max_len=max_len).select(
        "device_id", "start_pos", "end_pos", "length"
    )


def run_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: matches per pattern variant and the longest run."""
    return P.match_counts(device_runs(spark, tables_dir), DEVICE)


def match_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each followed-run match rendered as one message of its states."""
    return P.followed_runs(device_runs(spark, tables_dir), DEVICE, value="value").select(
        "device_id", "start_pos", "end_pos", "value"
    )


def match_flat_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each followed-run match rendered by its first state only."""
    return P.followed_runs(device_runs(spark, tables_dir), DEVICE, value="value", only_first_state=True).select(
        "device_id", "start_pos", "end_pos", "value"
    )


def length_tiebreak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device events ranked by time, longer messages first on equal timestamps."""
    ev = _feed(spark, tables_dir).filter(F.col("device_id").isNotNull() & F.col("value").isNotNull())
    ev = ev.select("seq", "device_id", "ts", "value").withColumn("_neg_len", -F.char_length("value"))
    ranked = sequence_positions(ev, DEVICE, ["ts", "_neg_len", "seq"], distinct=True)
    return ranked.select("seq", "device_id", "ts", "value", F.col("pos").alias("rank"))


# ------------------------------------------------------- group until duplicate


def group_until_duplicate_drop_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups closed when a value repeats; the next group keeps what followed the earlier copy."""
    return G.drop_through_groups(device_runs(spark, tables_dir), DEVICE)


def group_until_duplicate_drop_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's sequence cut into groups at every event repeating a value of its group."""
    return G.drop_all_groups(device_runs(spark, tables_dir), DEVICE)


def group_until_duplicate_drop_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group until a value repeats; then remove only the earlier copy and go on."""
    return G.drop_copy_groups(device_runs(spark, tables_dir), DEVICE)


# ---------------------------------------------------------------- windows


def ordered_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's messages per UTC day in event order, no separator."""
    ev = _keyed_rows(spark, tables_dir).withColumn("day", utc_day("ts"))
    n_items, text = distinct_concat_aggs("value", DEVICE_ORDER)
    return ev.groupBy("device_id", "day").agg(n_items.alias("n_items"), text.alias("value"))


def device_window_concat(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    """Each device's messages per 10-second window of event time, late rows included."""
    ev = _keyed_rows(spark, tables_dir)
    return window_concat(ev, "ts", seconds, DEVICE_ORDER, keys=DEVICE, distinct_items=True).select(
        "device_id", "window_start", "window_end", F.col("n_items").cast("long"), "value"
    )


def _keyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a device and a value, redelivered copies still present."""
    rows = _feed(spark, tables_dir).filter(F.col("device_id").isNotNull() & F.col("value").isNotNull())
    return rows.select(*EVENT_COLUMNS)


def _valued_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a value, redelivered copies still present."""
    return _feed(spark, tables_dir).filter(F.col("value").isNotNull()).select("seq", "ts", "value", "batch_no", "arrived_at")


def _valued_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_events(_feed(spark, tables_dir).filter(F.col("value").isNotNull()), ("ts", "value", "batch_no", "arrived_at"))


def concat_rollup(spark: SparkSession, tables_dir: str, fine_seconds: int = 10, coarse_seconds: int = 3600) -> DataFrame:
    """Hourly concatenations built by joining 10-second partials left to right."""
    partials = window_concat(_valued_rows(spark, tables_dir), "ts", fine_seconds, DEVICE_ORDER, distinct_items=True)
    return rollup_concat(partials, coarse_seconds).select(
        "window_start", "window_end", F.col("n_items").cast("long"), "value"
    )


def ingestion_time_window_concat(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    """Feed messages concatenated per window of arrival time (no event is late)."""
    return window_concat(
        _valued_rows(spark, tables_dir), "arrived_at", seconds, ["arrived_at", "seq"], distinct_items=True
    ).select(
        "window_start", "window_end", F.col("n_items").cast("long"), "value"
    )


def _final_watermark_us(rows: DataFrame, delay_seconds: float):
    """Scalar subquery: the watermark after the last batch."""
    return rows.agg(F.max(F.unix_micros("ts")) - F.lit(int(round(delay_seconds * 1_000_000)))).scalar()


def watermark_close(spark: SparkSession, tables_dir: str, seconds: int = 3600, delay_seconds: float = 0.0) -> DataFrame:
    """Events per hourly window, each window once the watermark passed its end; late rows dropped."""
    rows = distinct_events(_feed(spark, tables_dir), ("ts", "batch_no"))
    wm = with_watermark_before(rows, delay_seconds)
    wm = wm.withColumn("window_start", epoch_window_start("ts", seconds)).withColumn(
        "window_end", window_end("window_start", seconds)
    )
    kept = wm.filter(~window_is_late("window_end"))
    closed = kept.filter(F.unix_micros("window_end") <= _final_watermark_us(rows, delay_seconds))
    return closed.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).cast("long").alias("n_events"))


def watermark_dropped_rows(spark: SparkSession, tables_dir: str, seconds: int = 10, delay_seconds: float = 0.0) -> DataFrame:
    """Per 10-second window: rows the streaming window job drops as late, and in which batches."""
    rows = _valued_events(spark, tables_dir)
    wm = with_watermark_before(rows, delay_seconds)
    wm = wm.withColumn("window_start", epoch_window_start("ts", seconds)).withColumn(
        "window_end", window_end("window_start", seconds)
    )
    late = wm.filter(window_is_late("window_end"))
    return late.groupBy("window_start").agg(
        F.count(F.lit(1)).cast("long").alias("n_dropped"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
    )


def stream_window_items(rows: DataFrame, literals: DataFrame) -> DataFrame:
    """Feed rows plus literals stamped with the first batch's smallest ``ts``.

    ``_kind`` orders literals before feed rows at equal ``ts``.
    """
    first_batch = rows.agg(F.min("batch_no")).scalar()
    first_ts = rows.filter(F.col("batch_no") == first_batch).agg(F.min("ts")).scalar()
    feed_items = rows.select(
        "ts", "batch_no", F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("pos"), "seq", "value"
    )
    lits = literals.select(
        first_ts.alias("ts"),
        first_batch.alias("batch_no"),
        F.lit(0).alias("_kind"),
        F.col("pos").cast("int").alias("pos"),
        F.lit(None).cast("long").alias("seq"),
        "value",
    )
    return feed_items.unionByName(lits)


def closed_windows(
    rows: DataFrame, literals: DataFrame, seconds: int = 10, delay_seconds: float = 0.0
) -> DataFrame:
    """Closed windows a streaming window job appends, from all of its batches at once.

    ``rows``: feed rows with a value (``seq, ts, value, batch_no``);
    redelivered copies may be present and count once. Late rows (window
    closed by the previous batch's watermark) are dropped; windows still
    open after the last batch are not emitted.
    """
    items = with_watermark_before(stream_window_items(rows, literals), delay_seconds, basis=rows)
    items = items.withColumn("window_start", epoch_window_start("ts", seconds)).withColumn(
        "window_end", window_end("window_start", seconds)
    )
    kept = items.filter(~window_is_late("window_end"))
    closed = kept.filter(F.unix_micros("window_end") <= _final_watermark_us(rows, delay_seconds))
    return window_concat(
        closed.drop("window_start", "window_end"), "ts", seconds, ["ts", "_kind", "pos", "seq"], distinct_items=True
    ).select(
        "window_start", "window_end", F.col("n_items").cast("long"), "value"
    )


def window_concat_stream(
    spark: SparkSession, tables_dir: str, seconds: int = 10, delay_seconds: float = 0.0
) -> DataFrame:
    """The closed windows a streaming run of the window job appends over the whole feed."""
    seeds = job_literals(read_table(spark, tables_dir, "seed_messages"), "window_concat")
    return closed_windows(_valued_rows(spark, tables_dir), seeds, seconds, delay_seconds)


# Reference SQL (DuckDB dialect, tables as views named after them) stating what
# the functions above return; tests compare each function with it.

RUN_START_POSITIONS_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)

SELECT seq, device_id, pos, prev_pos, run_start FROM rr
"""

REPEAT_PREDICATE_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)

SELECT seq, device_id, pos, prev_pos FROM rr
WHERE pos > 1 AND prev_pos >= prev_run_start
"""

DISTINCT_RUNS_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)
,
m AS (SELECT device_id, pos, seq, unnest(generate_series(run_start, pos)) AS i FROM rr)
SELECT m.device_id, m.i AS start_pos, m.pos AS end_pos, a.seq AS start_seq, m.seq AS end_seq,
       m.pos - m.i + 1 AS length
FROM m JOIN rr a ON a.device_id = m.device_id AND a.pos = m.i
"""

FOLLOWED_RUNS_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)
,
m AS (SELECT device_id, pos, seq, next_seq, unnest(generate_series(run_start, pos - 1)) AS i
      FROM rr WHERE pos < n AND run_start <= pos - 1)
SELECT m.device_id, m.i AS start_pos, m.pos AS end_pos, a.seq AS start_seq, m.seq AS end_seq,
       m.next_seq, m.pos - m.i + 1 AS length
FROM m JOIN rr a ON a.device_id = m.device_id AND a.pos = m.i
"""

SKIP_TO_START_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)
,
m AS (SELECT device_id, pos, unnest(generate_series(run_start, least(pos, last_run_start))) AS i FROM rr)
SELECT device_id, i AS start_pos, pos AS end_pos, pos - i + 1 AS length FROM m
"""

SKIP_TO_MIDDLE_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)

SELECT device_id, pos AS start_pos, pos + 1 AS end_pos, seq AS start_seq, next_seq AS end_seq
FROM rr WHERE pos + 1 < n AND value <> next_value
"""

BOUNDED_DISTINCT_RUNS_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)
,
m AS (SELECT device_id, pos, unnest(generate_series(greatest(run_start, pos - 4), pos)) AS i FROM rr)
SELECT device_id, i AS start_pos, pos AS end_pos, pos - i + 1 AS length FROM m
"""

LONGEST_RUNS_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)
,
l AS (SELECT device_id, run_start, pos FROM rr WHERE next_run_start IS NULL OR next_run_start > run_start)
SELECT l.device_id, l.run_start AS start_pos, l.pos AS end_pos, l.pos - l.run_start + 1 AS length,
       string_agg(a.value, ':' ORDER BY a.pos) AS value
FROM l JOIN rr a ON a.device_id = l.device_id AND a.pos BETWEEN l.run_start AND l.pos
GROUP BY l.device_id, l.run_start, l.pos
"""

GROUP_UNTIL_DUPLICATE_DROP_THROUGH_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)
,
l AS (SELECT device_id, run_start, pos, next_run_start IS NOT NULL AS closed
      FROM rr WHERE next_run_start IS NULL OR next_run_start > run_start),
g AS (
    SELECT l.device_id, l.pos AS end_pos, l.closed, string_agg(a.value, ':' ORDER BY a.pos) AS value
    FROM l JOIN rr a ON a.device_id = l.device_id AND a.pos BETWEEN l.run_start AND l.pos
    GROUP BY l.device_id, l.run_start, l.pos, l.closed
)
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY end_pos) AS group_no,
       end_pos, closed, value
FROM g
"""

RUN_MATCH_COUNTS_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)

SELECT device_id,
    max(n) AS n_events,
    sum(pos - run_start + 1) AS n_distinct_runs,
    sum(CASE WHEN pos < n THEN pos - run_start ELSE 0 END) AS n_followed_runs,
    sum(least(pos, last_run_start) - run_start + 1) AS n_skip_to_start,
    sum(CASE WHEN pos + 1 < n AND value <> next_value THEN 1 ELSE 0 END) AS n_skip_to_middle,
    max(pos - run_start + 1) AS max_run
FROM rr GROUP BY device_id
"""

MATCH_SELECT_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)
,
m AS (SELECT device_id, pos, unnest(generate_series(run_start, pos - 1)) AS i
      FROM rr WHERE pos < n AND run_start <= pos - 1)
SELECT m.device_id, m.i AS start_pos, m.pos AS end_pos,
       'Evaluated these states ' || string_agg(a.value, ':' ORDER BY a.pos) AS value
FROM m JOIN rr a ON a.device_id = m.device_id AND a.pos BETWEEN m.i AND m.pos
GROUP BY m.device_id, m.i, m.pos
"""

MATCH_FLAT_SELECT_SQL = """
WITH 
e AS (
    SELECT DISTINCT seq, device_id, ts, value
    FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos
    FROM e
),
q AS (
    SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos
    FROM p
),
r AS (
    SELECT *,
        1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
        count(*) OVER (PARTITION BY device_id) AS n,
        lead(seq) OVER (PARTITION BY device_id ORDER BY pos) AS next_seq,
        lead(value) OVER (PARTITION BY device_id ORDER BY pos) AS next_value
    FROM q
),
rr AS (
    SELECT *,
        max(run_start) OVER (PARTITION BY device_id) AS last_run_start,
        lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start,
        lag(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS prev_run_start
    FROM r
)
,
m AS (SELECT device_id, pos, unnest(generate_series(run_start, pos - 1)) AS i
      FROM rr WHERE pos < n AND run_start <= pos - 1)
SELECT m.device_id, m.i AS start_pos, m.pos AS end_pos, 'Evaluated these states ' || a.value AS value
FROM m JOIN rr a ON a.device_id = m.device_id AND a.pos = m.i
"""

LENGTH_TIEBREAK_SQL = """
WITH e AS (
    SELECT DISTINCT seq, device_id, ts, value FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
)
SELECT seq, device_id, ts, value,
       row_number() OVER (PARTITION BY device_id ORDER BY ts, length(value) DESC, seq) AS rank
FROM e
"""

ORDERED_CONCAT_SQL = """
WITH e AS (
    SELECT DISTINCT seq, device_id, ts, value FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
)
SELECT device_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_items,
       string_agg(value, '' ORDER BY ts, seq) AS value
FROM e GROUP BY device_id, CAST(timezone('UTC', ts) AS DATE)
"""

DEVICE_WINDOW_CONCAT_SQL = """
WITH e AS (
    SELECT DISTINCT seq, device_id, ts, value FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
)
SELECT device_id, to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start, to_timestamp(floor(epoch_us(ts) / 10000000) * 10) + INTERVAL 10 SECOND AS window_end,
       count(*) AS n_items, string_agg(value, '' ORDER BY ts, seq) AS value
FROM e GROUP BY device_id, to_timestamp(floor(epoch_us(ts) / 10000000) * 10)
"""

CONCAT_ROLLUP_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, value FROM status_events WHERE value IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_items, string_agg(value, '' ORDER BY ts, seq) AS value
FROM e GROUP BY to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600)
"""

INGESTION_TIME_WINDOW_CONCAT_SQL = """
WITH e AS (SELECT DISTINCT seq, arrived_at, value FROM status_events WHERE value IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(arrived_at) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(arrived_at) / 10000000) * 10) + INTERVAL 10 SECOND AS window_end,
       count(*) AS n_items, string_agg(value, '' ORDER BY arrived_at, seq) AS value
FROM e GROUP BY to_timestamp(floor(epoch_us(arrived_at) / 10000000) * 10)
"""

STATUS_FEED_INGEST_SQL = """
WITH e AS (SELECT DISTINCT seq, device_id, ts, value, batch_no FROM status_events),

bt AS (SELECT batch_no, max(epoch_us(ts)) AS mx FROM e GROUP BY batch_no),
bw AS (
    SELECT batch_no,
        max(mx) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm_before
    FROM bt
),
fw AS (SELECT max(epoch_us(ts)) - 600000000 AS final_wm FROM e)

SELECT e.seq, e.device_id, e.ts, e.value, e.batch_no,
       coalesce(epoch_us(e.ts) < bw.wm_before, false) AS late
FROM e JOIN bw USING (batch_no)
"""

WATERMARK_CLOSE_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, value, batch_no FROM status_events),

bt AS (SELECT batch_no, max(epoch_us(ts)) AS mx FROM e GROUP BY batch_no),
bw AS (
    SELECT batch_no,
        max(mx) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 0 AS wm_before
    FROM bt
),
fw AS (SELECT max(epoch_us(ts)) - 0 AS final_wm FROM e)
,
k AS (
    SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start FROM e JOIN bw USING (batch_no)
    WHERE NOT coalesce(epoch_us(to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600)) + 3600000000 <= bw.wm_before, false)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_events
FROM k, fw
WHERE epoch_us(window_start) + 3600000000 <= fw.final_wm
GROUP BY window_start
"""

WATERMARK_DROPPED_ROWS_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, value, batch_no FROM status_events WHERE value IS NOT NULL),

bt AS (SELECT batch_no, max(epoch_us(ts)) AS mx FROM e GROUP BY batch_no),
bw AS (
    SELECT batch_no,
        max(mx) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 0 AS wm_before
    FROM bt
),
fw AS (SELECT max(epoch_us(ts)) - 0 AS final_wm FROM e)

SELECT to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start, count(*) AS n_dropped,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM e JOIN bw USING (batch_no)
WHERE epoch_us(to_timestamp(floor(epoch_us(ts) / 10000000) * 10)) + 10000000 <= bw.wm_before
GROUP BY to_timestamp(floor(epoch_us(ts) / 10000000) * 10)
"""

WINDOW_CONCAT_STREAM_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, value, batch_no FROM status_events WHERE value IS NOT NULL),

bt AS (SELECT batch_no, max(epoch_us(ts)) AS mx FROM e GROUP BY batch_no),
bw AS (
    SELECT batch_no,
        max(mx) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 0 AS wm_before
    FROM bt
),
fw AS (SELECT max(epoch_us(ts)) - 0 AS final_wm FROM e)
,
fb AS (SELECT min(batch_no) AS b FROM e),
fts AS (SELECT min(ts) AS t FROM e WHERE batch_no = (SELECT b FROM fb)),
items AS (
    SELECT ts, batch_no, 1 AS kind, NULL::INTEGER AS pos, seq, value FROM e
    UNION ALL
    SELECT (SELECT t FROM fts), (SELECT b FROM fb), 0, pos, NULL::BIGINT, value
    FROM seed_messages WHERE job_name = 'window_concat'
),
k AS (
    SELECT i.*, to_timestamp(floor(epoch_us(i.ts) / 10000000) * 10) AS window_start FROM items i JOIN bw USING (batch_no)
    WHERE NOT coalesce(epoch_us(to_timestamp(floor(epoch_us(i.ts) / 10000000) * 10)) + 10000000 <= bw.wm_before, false)
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS n_items,
       string_agg(value, '' ORDER BY ts, kind, pos, seq) AS value
FROM k, fw
WHERE epoch_us(window_start) + 10000000 <= fw.final_wm
GROUP BY window_start
"""

FEED_LATE_ROWS_PER_BATCH_SQL = """
WITH e AS (SELECT DISTINCT seq, device_id, ts, value, batch_no FROM status_events),
bt AS (SELECT batch_no, max(epoch_us(ts)) AS mx FROM e GROUP BY batch_no),
bw AS (
    SELECT batch_no,
        max(mx) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm_before
    FROM bt
)
SELECT e.batch_no, count(*) AS n_rows,
       sum(CASE WHEN epoch_us(e.ts) < bw.wm_before THEN 1 ELSE 0 END) AS n_late
FROM e JOIN bw USING (batch_no)
GROUP BY e.batch_no
"""

RUN_LENGTH_HISTOGRAM_SQL = """
WITH e AS (
    SELECT DISTINCT seq, device_id, ts, value FROM status_events
    WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS pos FROM e),
q AS (SELECT *, coalesce(lag(pos) OVER (PARTITION BY device_id, value ORDER BY pos), 0) AS prev_pos FROM p),
r AS (
    SELECT *, 1 + max(prev_pos) OVER (PARTITION BY device_id ORDER BY pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
    FROM q
),
l AS (
    SELECT device_id, pos - run_start + 1 AS length,
           lead(run_start) OVER (PARTITION BY device_id ORDER BY pos) AS next_run_start, run_start
    FROM r
)
SELECT device_id, length, count(*) AS n_runs
FROM l WHERE next_run_start IS NULL OR next_run_start > run_start
GROUP BY device_id, length
"""

RUN_FREQUENCIES_SQL = f"""
SELECT value, count(*) AS n_runs, count(DISTINCT device_id) AS n_devices FROM ({LONGEST_RUNS_SQL}) GROUP BY value
"""

STATUS_PERIODS_SQL = """
WITH e AS (
    SELECT DISTINCT seq, device_id, ts, value FROM status_events WHERE device_id IS NOT NULL AND value IS NOT NULL
),
p AS (SELECT *, lag(value) OVER d IS DISTINCT FROM value AS begins FROM e WINDOW d AS (PARTITION BY device_id ORDER BY ts, seq)),
g AS (SELECT *, sum(begins::INT) OVER (PARTITION BY device_id ORDER BY ts, seq) AS period FROM p),
s AS (
    SELECT device_id, period, arg_min(seq, (ts, seq)) AS start_seq, any_value(value) AS value, count(*) AS n_events, min(ts) AS started_at
    FROM g GROUP BY device_id, period
)
SELECT device_id, start_seq, value, n_events, started_at, lead(started_at) OVER (PARTITION BY device_id ORDER BY period) AS ended_at FROM s
"""

LATE_RECORDS_PER_WINDOW_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, value, batch_no FROM status_events),
b AS (SELECT batch_no, max(epoch_us(ts)) AS latest FROM e GROUP BY batch_no),
w AS (SELECT batch_no, max(latest) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS mark FROM b)
SELECT time_bucket(INTERVAL 10 SECOND, ts) AS window_start, batch_no, count(*) AS n_late,
       count(*) FILTER (value IS NOT NULL AND epoch_us(time_bucket(INTERVAL 10 SECOND, ts)) + 10000000 <= mark) AS n_dropped
FROM e JOIN w USING (batch_no) WHERE epoch_us(ts) < mark
GROUP BY ALL
"""
