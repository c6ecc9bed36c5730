"""Reports and data-preparation steps over a topic archive and its consumers.

Each function takes the folder holding the tables and returns a DataFrame.
Records are always deduplicated on (topic, partition, offset) first, since
the archive is an at-least-once export.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.text import decode_utf8, first_char, valid_utf8
from runnel.functions.time import epoch_window_start
from runnel.operators import partition_log as PL
from runnel.operators.windows import window_concat, window_counts
from runnel.plans.topic_jobs import CAPITALIZE_TOPICS, MAIN_TOPIC, topic_records
from runnel.sources.literals import job_literals
from runnel.sources.offsets import read_from, start_offsets
from runnel.sources.sinks import encode_for_topic
from runnel.sources.tables import read_table
from runnel.sources.topic import for_topics

# Names of the record checks, in the order they are reported.
VALIDATION_CHECKS = ("bad_timestamp_type", "empty_value", "malformed_key", "malformed_utf8", "null_value")


def topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record with its key and value as text and a UTF-8 validity flag."""
    recs = topic_records(spark, tables_dir, None, ["timestamp", "key", "value"])
    return recs.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("text"),
        valid_utf8("value").alias("valid_utf8"),
    )


def record_problems(records: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the failed checks, sorted, or an empty array."""
    checks = {
        "bad_timestamp_type": ~F.coalesce(F.col("timestampType").isin(0, 1), F.lit(False)),
        "empty_value": F.coalesce(F.length("value") == 0, F.lit(False)),
        "malformed_key": F.col("key").isNotNull() & ~F.coalesce(valid_utf8("key"), F.lit(True)),
        "malformed_utf8": F.col("value").isNotNull() & ~F.coalesce(valid_utf8("value"), F.lit(True)),
        "null_value": F.col("value").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in VALIDATION_CHECKS]))
    return records.withColumn("reasons", reasons)


def topic_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records failing at least one check, with the reasons."""
    checked = record_problems(topic_records(spark, tables_dir, None, ["key", "value", "timestampType"]))
    return checked.filter(F.size("reasons") > 0).select("topic", "partition", "offset", "reasons")


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean records, quarantined records with reasons, counts per reason)."""
    checked = record_problems(records)
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.filter(F.size("reasons") > 0)
    counts = quarantine.select(F.explode("reasons").alias("reason")).groupBy("reason").count()
    return clean, quarantine, counts


def write_validated(records: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean and quarantined records as Parquet tables; return counts per reason."""
    clean, quarantine, counts = split_valid(records)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return counts


def _start_report(records: DataFrame, starts: DataFrame) -> DataFrame:
    return read_from(records, starts).select("topic", "partition", "offset", "timestamp")


def start_earliest(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] = (MAIN_TOPIC,), start: str | _dt.datetime = "2026-03-07 03:00:00"
) -> DataFrame:
    """Records a consumer starting from the oldest retained offset at ``start`` reads."""
    snaps = read_table(spark, tables_dir, "partition_snapshots")
    return _start_report(topic_records(spark, tables_dir, topics, ["timestamp"]), start_offsets(snaps, topics, "earliest", start))


def start_latest(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] = (MAIN_TOPIC,), start: str | _dt.datetime = "2026-03-06 09:00:00"
) -> DataFrame:
    """Records a consumer starting from the newest offsets at ``start`` reads."""
    snaps = read_table(spark, tables_dir, "partition_snapshots")
    return _start_report(topic_records(spark, tables_dir, topics, ["timestamp"]), start_offsets(snaps, topics, "latest", start))


def start_committed(
    spark: SparkSession,
    tables_dir: str,
    group_id: str = "grp-upper",
    topics: Sequence[str] = CAPITALIZE_TOPICS,
    start: str | _dt.datetime = "2026-03-05 14:05:00",
) -> DataFrame:
    """Records a group resuming from its committed offsets at ``start`` reads."""
    snaps = read_table(spark, tables_dir, "partition_snapshots")
    commits = read_table(spark, tables_dir, "consumer_commits")
    starts = start_offsets(snaps, topics, "committed", start, commits=commits, group_id=group_id)
    return _start_report(topic_records(spark, tables_dir, topics, ["timestamp"]), starts)


def literal_source(spark: SparkSession, tables_dir: str, jobs: str | Sequence[str] | None = None) -> DataFrame:
    """The jobs' literal message lists, exactly as stored."""
    return job_literals(read_table(spark, tables_dir, "seed_messages"), jobs)


def topic_sink_encode(spark: SparkSession, tables_dir: str, output_topic: str = "svc.status.upper") -> DataFrame:
    """Distinct records shaped as keyless output records with re-encoded values."""
    recs = topic_records(spark, tables_dir, None, ["value"])
    text = recs.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("value").alias("_stored"),
        decode_utf8("value").alias("value"),
    )
    out = encode_for_topic(text, output_topic)
    return out.select(
        "source_topic",
        "source_partition",
        "source_offset",
        "topic",
        "key",
        "value",
        F.coalesce(F.col("value") != F.col("_stored"), F.lit(False)).alias("changed"),
    )


def archive_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with one row per (topic, partition, offset), all columns as stored."""
    return topic_records(spark, tables_dir, None).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers"
    )


def union_all(
    spark: SparkSession,
    tables_dir: str,
    topic_a: str = "svc.status",
    topic_b: str = "svc.status.replay",
    seed_job: str = "capitalize",
) -> DataFrame:
    """Two topics and a literal list merged into one stream of decoded messages."""
    def side(topic: str) -> DataFrame:
        return topic_records(spark, tables_dir, [topic], ["value"]).select(
            F.col("topic").alias("source"),
            "partition",
            "offset",
            F.lit(None).cast("int").alias("pos"),
            decode_utf8("value").alias("text"),
        )

    seeds = job_literals(read_table(spark, tables_dir, "seed_messages"), seed_job).select(
        F.lit("seed").alias("source"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.col("pos").cast("int").alias("pos"),
        F.col("value").alias("text"),
    )
    return side(topic_a).unionByName(side(topic_b)).unionByName(seeds)


def key_by_first_char(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record keyed by the first character of its text."""
    recs = topic_records(spark, tables_dir, None, ["value"])
    return recs.select("topic", "partition", "offset", first_char(decode_utf8("value")).alias("first_char"))


def first_char_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and first character (null values form their own group)."""
    keyed = key_by_first_char(spark, tables_dir)
    return keyed.groupBy("topic", "first_char").agg(F.count(F.lit(1)).cast("long").alias("n_records"))


def tumbling_window_counts(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC, seconds: int = 10) -> DataFrame:
    """Distinct records of a topic per tumbling window of record time."""
    recs = topic_records(spark, tables_dir, [topic], ["timestamp"])
    return window_counts(recs, "timestamp", seconds).select(
        "window_start", "window_end", F.col("n_records").cast("long")
    )


def keyed_window_concat(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC, seconds: int = 10) -> DataFrame:
    """Messages concatenated per first character and tumbling window."""
    recs = for_topics(read_table(spark, tables_dir, "topic_log"), [topic]).filter(F.col("value").isNotNull())
    items = recs.select("timestamp", "partition", "offset", decode_utf8("value").alias("value")).withColumn(
        "first_char", first_char("value")
    )
    order = ["timestamp", "partition", "offset"]
    return window_concat(items, "timestamp", seconds, order, keys=["first_char"], distinct_items=True).select(
        "first_char", "window_start", "window_end", F.col("n_items").cast("long"), "value"
    )


# Quantile levels reported for window sizes.
WINDOW_SIZE_LEVELS = (0.5, 0.9, 0.99, 0.999)


def window_size_quantiles(
    spark: SparkSession,
    tables_dir: str,
    topic: str = MAIN_TOPIC,
    seconds: int = 10,
    levels: Sequence[float] = WINDOW_SIZE_LEVELS,
    accuracy: int = 20_000,
) -> DataFrame:
    """Approximate quantiles of records per non-empty window (rank error 1/accuracy)."""
    counts = tumbling_window_counts(spark, tables_dir, topic, seconds)
    q = counts.agg(F.percentile_approx("n_records", list(levels), accuracy).alias("q"))
    return q.select(
        F.posexplode("q").alias("_i", "n_records")
    ).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in levels]), (F.col("_i") + 1).cast("int")).alias("level"),
        F.col("n_records").cast("long"),
    )


def approx_distinct_keys_per_hour(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC, lg_k: int = 14) -> DataFrame:
    """Per hour: exact record count and a HyperLogLog estimate of distinct keys.

    The DataSketches HLL sketch keeps exact coupon lists while a group is
    small and switches to ``2**lg_k`` registers (about 1.04 / 2**(lg_k/2)
    relative error) beyond; sketches merge map-side, so a hot hour costs a
    fixed amount of memory. Null keys are not counted. The sketch skips empty
    strings, so each key is sketched behind a constant byte.
    """
    key = F.concat(F.lit(bytearray(b"k")), F.col("key"))
    recs = topic_records(spark, tables_dir, [topic], ["timestamp", "key"])
    return (
        recs.withColumn("hour_start", epoch_window_start("timestamp", 3600))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_records"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)), F.lit(0)).cast("long").alias("n_keys"),
        )
    )


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, records, copies, offset span, gaps, delete markers, time span."""
    return PL.partition_summary(read_table(spark, tables_dir, "topic_log"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of missing offsets between consecutive records of a partition."""
    return PL.offset_gaps(read_table(spark, tables_dir, "topic_log"))


def late_records(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Records whose create time lags earlier-appended records by more than the threshold."""
    return PL.late_records(read_table(spark, tables_dir, "topic_log"), threshold_seconds)


def key_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and key with share and partition spread."""
    return PL.key_distribution(topic_records(spark, tables_dir, None, ["key"]))


def producer_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a producer appended more than once at different offsets."""
    return PL.producer_retries(topic_records(spark, tables_dir, None, ["key", "value", "timestamp"]))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of every group behind every snapshot of its partitions."""
    return PL.consumer_lag(
        read_table(spark, tables_dir, "consumer_commits"), read_table(spark, tables_dir, "partition_snapshots")
    )


def offset_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group backwards."""
    return PL.offset_resets(read_table(spark, tables_dir, "consumer_commits"))


def _run_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.run_ranges(
        read_table(spark, tables_dir, "job_runs"),
        read_table(spark, tables_dir, "partition_snapshots"),
        read_table(spark, tables_dir, "consumer_commits"),
    )


def run_read_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range and record count each job run read per input partition."""
    return PL.run_read_ranges(_run_ranges(spark, tables_dir), read_table(spark, tables_dir, "topic_log"))


def run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and partition: records unread, read once and read repeatedly across runs."""
    return PL.run_coverage(
        _run_ranges(spark, tables_dir),
        read_table(spark, tables_dir, "topic_log"),
        read_table(spark, tables_dir, "partition_snapshots"),
    )


# Reference SQL (DuckDB dialect, tables as views named after them) stating what
# the functions above return; tests compare each function with it.

ARCHIVE_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType, headers FROM topic_log
"""

LITERAL_SOURCE_SQL = """
SELECT job_name, pos, value FROM seed_messages
"""

PARTITION_OFFSET_SUMMARY_SQL = """
WITH 
rec AS (SELECT DISTINCT * FROM topic_log)

SELECT t.topic, t.partition, t.n_rows, r.n_records, t.n_rows - r.n_records AS n_copies,
       r.min_offset, r.max_offset, r.max_offset - r.min_offset + 1 - r.n_records AS n_missing,
       r.n_delete_markers, r.min_timestamp, r.max_timestamp
FROM (SELECT topic, partition, count(*) AS n_rows FROM topic_log GROUP BY topic, partition) t
JOIN (SELECT topic, partition, count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
             count(*) FILTER (WHERE value IS NULL) AS n_delete_markers,
             min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
      FROM rec GROUP BY topic, partition) r
USING (topic, partition)
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_log),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS a FROM o)
SELECT topic, partition, a + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - a - 1 AS n_missing
FROM l WHERE a IS NOT NULL AND "offset" > a + 1
"""

LATE_RECORDS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_log),
l AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM o)
SELECT topic, partition, "offset", timestamp,
       CAST(floor((epoch_us(ahead) - epoch_us(timestamp)) / 1000) AS BIGINT) AS lateness_ms
FROM l WHERE epoch_us(ahead) - epoch_us(timestamp) > 60000000
"""

KEY_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset", key FROM topic_log),
k AS (SELECT topic, key, count(*) AS n_records, count(DISTINCT partition) AS n_partitions
      FROM o GROUP BY topic, key)
SELECT topic, key, n_records, n_records / sum(n_records) OVER (PARTITION BY topic) AS share, n_partitions
FROM k
"""

PRODUCER_RETRIES_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM topic_log)
SELECT topic, partition, key, timestamp, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS n_copies
FROM o GROUP BY topic, partition, key, value, timestamp HAVING count(*) >= 2
"""

TUMBLING_WINDOW_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_log WHERE topic = 'svc.status')
SELECT to_timestamp(floor(epoch_us(timestamp) / 10000000) * 10) AS window_start, to_timestamp(floor(epoch_us(timestamp) / 10000000) * 10) + INTERVAL 10 SECOND AS window_end,
       count(*) AS n_records
FROM o GROUP BY to_timestamp(floor(epoch_us(timestamp) / 10000000) * 10)
"""

START_EARLIEST_SQL = """
WITH 
bounds AS (
    SELECT topic, partition,
        coalesce(
            arg_min(log_start_offset, snapshot_ts) FILTER (WHERE snapshot_ts >= TIMESTAMPTZ '2026-03-07 03:00:00+00'),
            arg_max(log_start_offset, snapshot_ts)) AS log_start_offset,
        coalesce(
            arg_min(end_offset, snapshot_ts) FILTER (WHERE snapshot_ts >= TIMESTAMPTZ '2026-03-07 03:00:00+00'),
            arg_max(end_offset, snapshot_ts)) AS end_offset
    FROM partition_snapshots
    GROUP BY topic, partition
)
,
o AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_log WHERE topic = 'svc.status')
SELECT o.topic, o.partition, o."offset", o.timestamp
FROM o LEFT JOIN bounds b USING (topic, partition)
WHERE b.log_start_offset IS NULL OR o."offset" >= b.log_start_offset
"""

START_LATEST_SQL = """
WITH 
bounds AS (
    SELECT topic, partition,
        coalesce(
            arg_min(log_start_offset, snapshot_ts) FILTER (WHERE snapshot_ts >= TIMESTAMPTZ '2026-03-06 09:00:00+00'),
            arg_max(log_start_offset, snapshot_ts)) AS log_start_offset,
        coalesce(
            arg_min(end_offset, snapshot_ts) FILTER (WHERE snapshot_ts >= TIMESTAMPTZ '2026-03-06 09:00:00+00'),
            arg_max(end_offset, snapshot_ts)) AS end_offset
    FROM partition_snapshots
    GROUP BY topic, partition
)
,
o AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_log WHERE topic = 'svc.status')
SELECT o.topic, o.partition, o."offset", o.timestamp
FROM o LEFT JOIN bounds b USING (topic, partition)
WHERE b.end_offset IS NULL OR o."offset" >= b.end_offset
"""

START_COMMITTED_SQL = """
WITH 
bounds AS (
    SELECT topic, partition,
        coalesce(
            arg_min(log_start_offset, snapshot_ts) FILTER (WHERE snapshot_ts >= TIMESTAMPTZ '2026-03-05 14:05:00+00'),
            arg_max(log_start_offset, snapshot_ts)) AS log_start_offset,
        coalesce(
            arg_min(end_offset, snapshot_ts) FILTER (WHERE snapshot_ts >= TIMESTAMPTZ '2026-03-05 14:05:00+00'),
            arg_max(end_offset, snapshot_ts)) AS end_offset
    FROM partition_snapshots
    GROUP BY topic, partition
)
,
c AS (
    SELECT topic, partition, arg_max(committed_offset, (commit_ts, commit_id)) AS committed_offset
    FROM consumer_commits
    WHERE group_id = 'grp-upper' AND commit_ts <= TIMESTAMPTZ '2026-03-05 14:05:00+00'
    GROUP BY topic, partition
),
o AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_log
      WHERE topic IN ('svc.status', 'svc.status.replay')),
s AS (
    SELECT o.*,
        CASE
            WHEN b.end_offset IS NULL AND c.committed_offset IS NULL THEN NULL
            WHEN c.committed_offset IS NULL THEN b.end_offset
            WHEN b.log_start_offset IS NULL THEN c.committed_offset
            ELSE greatest(c.committed_offset, b.log_start_offset)
        END AS start_offset
    FROM o LEFT JOIN bounds b USING (topic, partition) LEFT JOIN c USING (topic, partition)
)
SELECT topic, partition, "offset", timestamp FROM s
WHERE start_offset IS NULL OR "offset" >= start_offset
"""

CONSUMER_LAG_SQL = """
WITH pairs AS (
    SELECT c.group_id, s.topic, s.partition, s.snapshot_ts, s.end_offset,
           arg_max(c.committed_offset, (c.commit_ts, c.commit_id)) AS committed_offset
    FROM partition_snapshots s
    JOIN consumer_commits c
      ON c.topic = s.topic AND c.partition = s.partition AND c.commit_ts <= s.snapshot_ts
    GROUP BY c.group_id, s.topic, s.partition, s.snapshot_ts, s.end_offset, s.snapshot_id
)
SELECT group_id, topic, partition, snapshot_ts, committed_offset, end_offset,
       end_offset - committed_offset AS lag
FROM pairs
"""

OFFSET_RESETS_SQL = """
WITH l AS (
    SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                          ORDER BY commit_ts, commit_id) AS previous_offset
    FROM consumer_commits
)
SELECT commit_id, group_id, topic, partition, commit_ts, previous_offset, committed_offset,
       previous_offset - committed_offset AS rewind
FROM l WHERE committed_offset < previous_offset
"""

RUN_READ_RANGES_SQL = """
WITH rp AS (
    SELECT r.run_id, r.job_name, r.group_id, r.start_mode, r.started_at, r.stopped_at, p.topic, p.partition
    FROM (SELECT *, unnest(input_topics) AS topic FROM job_runs) r
    JOIN (SELECT DISTINCT topic, partition FROM partition_snapshots) p USING (topic)
),
sb AS (
    SELECT rp.run_id, rp.topic, rp.partition,
        coalesce(arg_min(s.log_start_offset, s.snapshot_ts) FILTER (WHERE s.snapshot_ts >= rp.started_at),
                 arg_max(s.log_start_offset, s.snapshot_ts)) AS log_start_offset,
        coalesce(arg_min(s.end_offset, s.snapshot_ts) FILTER (WHERE s.snapshot_ts >= rp.started_at),
                 arg_max(s.end_offset, s.snapshot_ts)) AS end_offset,
        coalesce(arg_min(s.end_offset, s.snapshot_ts)
                     FILTER (WHERE rp.stopped_at IS NOT NULL AND s.snapshot_ts >= rp.stopped_at),
                 arg_max(s.end_offset, s.snapshot_ts)) AS to_offset
    FROM rp JOIN partition_snapshots s USING (topic, partition)
    GROUP BY rp.run_id, rp.topic, rp.partition
),
cm AS (
    SELECT rp.run_id, rp.topic, rp.partition,
           arg_max(c.committed_offset, (c.commit_ts, c.commit_id)) AS committed_offset
    FROM rp JOIN consumer_commits c
      ON c.group_id = rp.group_id AND c.topic = rp.topic AND c.partition = rp.partition
     AND c.commit_ts <= rp.started_at
    GROUP BY rp.run_id, rp.topic, rp.partition
),
rg AS (
    SELECT rp.run_id, rp.topic, rp.partition,
        CASE rp.start_mode
            WHEN 'earliest' THEN sb.log_start_offset
            WHEN 'latest' THEN sb.end_offset
            ELSE greatest(coalesce(cm.committed_offset, sb.end_offset), sb.log_start_offset)
        END AS from_offset,
        sb.to_offset
    FROM rp JOIN sb USING (run_id, topic, partition) LEFT JOIN cm USING (run_id, topic, partition)
),
o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_log)
SELECT rg.run_id, rg.topic, rg.partition, rg.from_offset, rg.to_offset,
       (SELECT count(*) FROM o WHERE o.topic = rg.topic AND o.partition = rg.partition
          AND o."offset" >= rg.from_offset AND o."offset" < rg.to_offset) AS n_records
FROM rg
"""

RUN_COVERAGE_SQL = """
WITH rp AS (
    SELECT r.run_id, r.job_name, r.group_id, r.start_mode, r.started_at, r.stopped_at, p.topic, p.partition
    FROM (SELECT *, unnest(input_topics) AS topic FROM job_runs) r
    JOIN (SELECT DISTINCT topic, partition FROM partition_snapshots) p USING (topic)
),
sb AS (
    SELECT rp.run_id, rp.topic, rp.partition,
        coalesce(arg_min(s.log_start_offset, s.snapshot_ts) FILTER (WHERE s.snapshot_ts >= rp.started_at),
                 arg_max(s.log_start_offset, s.snapshot_ts)) AS log_start_offset,
        coalesce(arg_min(s.end_offset, s.snapshot_ts) FILTER (WHERE s.snapshot_ts >= rp.started_at),
                 arg_max(s.end_offset, s.snapshot_ts)) AS end_offset,
        coalesce(arg_min(s.end_offset, s.snapshot_ts)
                     FILTER (WHERE rp.stopped_at IS NOT NULL AND s.snapshot_ts >= rp.stopped_at),
                 arg_max(s.end_offset, s.snapshot_ts)) AS to_offset
    FROM rp JOIN partition_snapshots s USING (topic, partition)
    GROUP BY rp.run_id, rp.topic, rp.partition
),
cm AS (
    SELECT rp.run_id, rp.topic, rp.partition,
           arg_max(c.committed_offset, (c.commit_ts, c.commit_id)) AS committed_offset
    FROM rp JOIN consumer_commits c
      ON c.group_id = rp.group_id AND c.topic = rp.topic AND c.partition = rp.partition
     AND c.commit_ts <= rp.started_at
    GROUP BY rp.run_id, rp.topic, rp.partition
),
rg AS (
    SELECT rp.run_id, rp.job_name, rp.topic, rp.partition,
        CASE rp.start_mode
            WHEN 'earliest' THEN sb.log_start_offset
            WHEN 'latest' THEN sb.end_offset
            ELSE greatest(coalesce(cm.committed_offset, sb.end_offset), sb.log_start_offset)
        END AS from_offset,
        sb.to_offset
    FROM rp JOIN sb USING (run_id, topic, partition) LEFT JOIN cm USING (run_id, topic, partition)
),
o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_log),
le AS (SELECT topic, partition, arg_max(end_offset, (snapshot_ts, snapshot_id)) AS last_end
       FROM partition_snapshots GROUP BY topic, partition),
jp AS (SELECT DISTINCT job_name, topic, partition FROM rp),
cov AS (
    SELECT jp.job_name, o.topic, o.partition, o."offset", count(rg.run_id) AS c
    FROM jp
    JOIN o ON o.topic = jp.topic AND o.partition = jp.partition
    JOIN le ON le.topic = o.topic AND le.partition = o.partition AND o."offset" < le.last_end
    LEFT JOIN rg ON rg.job_name = jp.job_name AND rg.topic = o.topic AND rg.partition = o.partition
                AND o."offset" >= rg.from_offset AND o."offset" < rg.to_offset
    GROUP BY jp.job_name, o.topic, o.partition, o."offset"
),
agg AS (
    SELECT job_name, topic, partition, count(*) AS n_records,
           count(*) FILTER (WHERE c = 0) AS n_unread,
           count(*) FILTER (WHERE c = 1) AS n_read_once,
           count(*) FILTER (WHERE c >= 2) AS n_read_more,
           sum(c) AS n_reads
    FROM cov GROUP BY job_name, topic, partition
)
SELECT jp.job_name, jp.topic, jp.partition,
       coalesce(agg.n_records, 0) AS n_records, coalesce(agg.n_unread, 0) AS n_unread,
       coalesce(agg.n_read_once, 0) AS n_read_once, coalesce(agg.n_read_more, 0) AS n_read_more,
       coalesce(agg.n_reads, 0) AS n_reads
FROM jp LEFT JOIN agg USING (job_name, topic, partition)
"""
