"""The four string jobs over a topic archive, as batch plans.

* ``capitalize``: input topics from the oldest record plus the job's literal
  messages, upper-cased;
* ``window_concat``: one topic plus three literals, concatenated in order per
  unkeyed 10-second tumbling window;
* ``followed_runs``: from the newest offsets at a start time, every
  duplicate-free run of two or more consecutive messages that another
  message follows, rendered as one message;
* ``distinct_runs``: likewise for runs of one or more messages.

The pattern jobs run on one global sequence (timestamp, then partition,
then offset) across partitions. Every function takes the folder holding the
tables and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.text import STATES_PREFIX, decode_utf8, upper_text
from runnel.operators import patterns as P
from runnel.operators.windows import window_concat
from runnel.plans.sequence import sequence_positions, sequence_runs
from runnel.sources.literals import job_literals
from runnel.sources.offsets import read_from, start_offsets
from runnel.sources.tables import read_table, table_path
from runnel.sources.topic import RECORD_ID, distinct_records, for_topics, read_archive

MAIN_TOPIC = "svc.status"
CAPITALIZE_TOPICS = ("svc.status", "svc.status.replay")
GLOBAL_ORDER = ["timestamp", "partition", "offset"]


def topic_records(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] | None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Distinct records of ``topics`` (all topics when None) with the id and ``columns``."""
    return distinct_records(for_topics(read_archive(spark, table_path(tables_dir, "topic_log")), topics), columns)


def capitalize(records: DataFrame, literals: DataFrame) -> DataFrame:
    """Upper-cased messages: records keep their id, literals their position.

    Returns ``topic, partition, offset, pos, value``.
    """
    recs = records.select(
        "topic", "partition", "offset", F.lit(None).cast("int").alias("pos"), upper_text(decode_utf8("value")).alias("value")
    )
    lits = literals.select(
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.col("pos").cast("int").alias("pos"),
        upper_text("value").alias("value"),
    )
    return recs.unionByName(lits)


def capitalize_job(spark: SparkSession, tables_dir: str, topics: Sequence[str] = CAPITALIZE_TOPICS) -> DataFrame:
    """The upper-casing job over the whole retained input plus its literal messages."""
    seeds = job_literals(read_table(spark, tables_dir, "seed_messages"), "capitalize")
    return capitalize(topic_records(spark, tables_dir, topics, ["value"]), seeds)


def window_items(records: DataFrame, literals: DataFrame) -> DataFrame:
    """Items of the window job: records with a value, and literals stamped with the
    smallest record timestamp. ``_kind`` puts literals before records on ties.
    Archive copies may still be present; they are identical items."""
    recs = records.filter(F.col("value").isNotNull()).select(
        F.col("timestamp").alias("ts"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("int").alias("pos"),
        "partition",
        "offset",
        decode_utf8("value").alias("value"),
    )
    first_ts = recs.agg(F.min("ts")).scalar()
    lits = literals.select(
        first_ts.alias("ts"),
        F.lit(0).alias("_kind"),
        F.col("pos").cast("int").alias("pos"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        "value",
    )
    return recs.unionByName(lits)


def window_concat_job(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC, seconds: int = 10) -> DataFrame:
    """Unkeyed tumbling-window concatenation of a topic plus the job's literals."""
    seeds = job_literals(read_table(spark, tables_dir, "seed_messages"), "window_concat")
    items = window_items(raw_records(spark, tables_dir, [topic]), seeds)
    order = ["ts", "_kind", "pos", "partition", "offset"]
    return window_concat(items, "ts", seconds, order, distinct_items=True).select(
        "window_start", "window_end", F.col("n_items").cast("long"), "value"
    )


def raw_records(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None) -> DataFrame:
    """Stored rows of ``topics``, archive copies included (for consumers that deduplicate)."""
    return for_topics(read_archive(spark, table_path(tables_dir, "topic_log")), topics)


def latest_start_records(spark: SparkSession, tables_dir: str, topic: str, start: str) -> DataFrame:
    """Stored rows of ``topic`` a consumer started at ``start`` from the newest offsets reads.

    Archive copies are still present; the run engine removes them.
    """
    snaps = read_table(spark, tables_dir, "partition_snapshots")
    starts = start_offsets(snaps, [topic], "latest", start)
    return read_from(raw_records(spark, tables_dir, [topic]).select(*RECORD_ID, "timestamp", "value"), starts)


def global_text_runs(records: DataFrame, **tuning) -> DataFrame:
    """Records with a value as one global sequence with runs (text in ``value``).

    ``records`` may hold archive copies of one topic; identical rows count once.
    """
    text = records.filter(F.col("value").isNotNull()).select(
        "timestamp", "partition", "offset", decode_utf8("value").alias("value")
    )
    return sequence_runs(text, [], GLOBAL_ORDER, "value", distinct=True, **tuning)


def followed_runs_job(
    spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC, start: str = "2026-03-02 06:00:00"
) -> DataFrame:
    """Followed runs of the topic read from the newest offsets at ``start``, rendered."""
    runs = global_text_runs(latest_start_records(spark, tables_dir, topic, start))
    return P.followed_runs(runs, [], value="value").select("start_pos", "end_pos", "value")


def distinct_runs_job(
    spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC, start: str = "2026-03-04 00:00:00"
) -> DataFrame:
    """All duplicate-free runs of the topic read from the newest offsets at ``start``, rendered."""
    runs = global_text_runs(latest_start_records(spark, tables_dir, topic, start))
    return P.all_runs(runs, [], value="value").select("start_pos", "end_pos", "value")


def global_longest_runs(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Maximal duplicate-free runs of the whole topic as one sequence."""
    runs = global_text_runs(raw_records(spark, tables_dir, [topic]))
    return P.longest_runs(runs, [], value="value", separator_prefix=STATES_PREFIX).select(
        "start_pos", "end_pos", "length", "value"
    )


def global_positions(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Every distinct record of the topic numbered in the global order."""
    recs = raw_records(spark, tables_dir, [topic]).select(*RECORD_ID, "timestamp")
    return sequence_positions(recs, [], GLOBAL_ORDER, distinct=True).select(
        "topic", "partition", "offset", "timestamp", "pos"
    )


def keyed_topic_distinct_runs(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """All duplicate-free runs per message key, rendered; hot keys are sliced."""
    recs = raw_records(spark, tables_dir, [topic]).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    text = recs.select("key", "timestamp", "partition", "offset", decode_utf8("value").alias("value"))
    runs = sequence_runs(text, ["key"], GLOBAL_ORDER, "value", distinct=True)
    return P.all_runs(runs, ["key"], value="value").select("key", "start_pos", "end_pos", "value")


def arrival_ordered_records(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Distinct records of ``topic`` with ``arrival``: the order the archive delivered them.

    The first copy of a record fixes its arrival; partitions interleave as
    the export did, not by timestamp.
    """
    raw = for_topics(read_archive(spark, table_path(tables_dir, "topic_log")), [topic]).withColumn(
        "arrival", F.monotonically_increasing_id()
    )
    first = F.min_by(F.struct("value", "timestamp"), "arrival")
    return raw.groupBy("topic", "partition", "offset").agg(
        F.min("arrival").alias("arrival"), first.alias("_r")
    ).select("topic", "partition", "offset", "arrival", "_r.value", "_r.timestamp")


def followed_runs_arrival_order(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """The followed-runs job over one sequence in archive delivery order."""
    recs = arrival_ordered_records(spark, tables_dir, topic).filter(F.col("value").isNotNull())
    text = recs.select("arrival", decode_utf8("value").alias("value"))
    runs = sequence_runs(text, [], ["arrival"], "value")
    return P.followed_runs(runs, [], value="value").select("start_pos", "end_pos", "value")



# Reference SQL (DuckDB dialect, tables as views named after them) stating what
# the functions above return; tests compare each function with it.

GLOBAL_POSITIONS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_log WHERE topic = 'svc.status')
SELECT topic, partition, "offset", timestamp,
       row_number() OVER (ORDER BY timestamp, partition, "offset") AS pos
FROM o
"""
