"""What past job runs read, how long messages waited for them, and what they wrote.

A run reads a range of offsets in each partition of its input topics. Ranges
are cut at every ``CHUNK`` offsets, and records meet the pieces of their own
chunk, so a partition with a third of all records spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.functions.text import decode_utf8, upper_text
from runnel.operators.partition_log import run_ranges
from runnel.plans.topic_jobs import topic_records
from runnel.session import new_shared_path, reuse
from runnel.sources.offsets import PARTITION
from runnel.sources.sinks import write_folder
from runnel.sources.tables import read_table

CHUNK = 1 << 16
#: Offsets read for each task that orders records and commits. Both are far smaller in a shuffle than in memory.
TASK_OFFSETS = 500_000
_RUN = ["run_id", *PARTITION]


def in_chunks(ranges: DataFrame, low: str, high: str, chunk_offsets: int = CHUNK) -> DataFrame:
    """Cut the ranges ``[low, high)`` where offset chunks end; adds ``chunk``. Empty ranges have no piece."""
    at = lambda x: F.floor(x / F.lit(chunk_offsets))
    cut = ranges.where(F.col(low) < F.col(high)).withColumn("chunk", F.explode(F.sequence(at(F.col(low)), at(F.col(high) - 1))))
    start = F.col("chunk") * chunk_offsets
    return cut.withColumns({low: F.greatest(low, start), high: F.least(F.col(high), start + chunk_offsets)})


def records_read(ranges: DataFrame, records: DataFrame, chunk_offsets: int = CHUNK) -> DataFrame:
    """Every record once for each run whose range holds it, with the columns of both and ``chunk``."""
    pieces = in_chunks(ranges, "from_offset", "to_offset", chunk_offsets)
    held = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("to_offset"))
    chunked = records.withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk_offsets)))
    return chunked.join(pieces, [*PARTITION, "chunk"]).where(held).drop("from_offset", "to_offset")


def first_commits(runs: DataFrame, ranges: DataFrame, commits: DataFrame) -> DataFrame:
    """When each run had first committed past an offset: ``run_id, topic, partition, low, high, processed_at``.

    Only commits of the run's group while it ran count. A commit processes the
    offsets from the highest committed before up to its own, so one that
    moves back processes nothing. Offsets outside the run's range are left out.
    """
    reading = ranges.join(runs.select("run_id", "group_id", "started_at", "stopped_at"), "run_id")
    during = (F.col("commit_ts") > F.col("started_at")) & (F.col("stopped_at").isNull() | (F.col("commit_ts") <= F.col("stopped_at")))
    made = commits.select("group_id", *PARTITION, "committed_offset", "commit_ts").join(reading, ["group_id", *PARTITION]).where(during)
    earlier = Window.partitionBy(*_RUN).orderBy("commit_ts", "committed_offset").rowsBetween(Window.unboundedPreceding, -1)
    steps = made.withColumns({
        "low": F.greatest(F.max("committed_offset").over(earlier), "from_offset"), "high": F.least("committed_offset", "to_offset")
    })
    return steps.where("low < high").select(*_RUN, "low", "high", F.col("commit_ts").alias("processed_at"))


def tasks_for(ranges: DataFrame, least: int = 8) -> int:
    """In how many tasks to order what the runs read, from the width of their ranges alone."""
    width = ranges.agg(F.sum(F.greatest(F.col("to_offset") - F.col("from_offset"), F.lit(0)))).first()[0]
    return max(least, (width or 0) // TASK_OFFSETS)


def processing_times(read: DataFrame, processed: DataFrame, chunk_offsets: int = CHUNK, tasks: int = 8) -> DataFrame:
    """Add ``processed_at`` to the records that runs read; null where no commit passed the record.

    Commits and records of a chunk are put in one order of offsets, in which
    each record takes the last commit before it.
    """
    steps = in_chunks(processed, "low", "high", chunk_offsets).select(
        *_RUN, "chunk", F.col("low").alias("offset"), F.struct("high", "processed_at").alias("step")
    )
    so_far = Window.partitionBy(*_RUN, "chunk").orderBy("offset", F.col("step").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = read.withColumn("record", F.lit(True)).unionByName(steps, allowMissingColumns=True).repartition(tasks, *_RUN, "chunk")
    both = both.withColumn("step", F.last("step", ignorenulls=True).over(so_far)).where("record")
    passed = F.when(F.col("offset") < F.col("step.high"), F.col("step.processed_at"))
    return both.withColumn("processed_at", passed).drop("step", "record")


def delay_report(delays: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: records, those without a delay, and the exact median, 99th percentile and maximum.

    Equal delays are counted first; the ranks come from their running count.
    """
    counts = delays.groupBy(*keys, "delay_us").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    known = F.when(F.col("delay_us").isNotNull(), F.col("n"))
    ranked = counts.withColumns({
        "reached": F.sum(known).over(group.orderBy("delay_us").rowsBetween(Window.unboundedPreceding, 0)), "known": F.sum(known).over(group)
    })
    at_least = lambda percent: F.min(F.when(F.col("reached") * 100 >= F.col("known") * percent, F.col("delay_us")))
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n_records"), F.coalesce(F.sum(F.when(F.col("delay_us").isNull(), F.col("n"))), F.lit(0)).alias("n_unprocessed"),
        at_least(50).alias("median_us"), at_least(99).alias("p99_us"), F.max("delay_us").alias("max_us"),
    )


def _ranges(spark: SparkSession, tables_dir: str, runs: DataFrame) -> DataFrame:
    ranges = run_ranges(runs, read_table(spark, tables_dir, "partition_snapshots"), read_table(spark, tables_dir, "consumer_commits"))
    return ranges.select(*_RUN, "from_offset", "to_offset")


def processing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, topic and hour of the messages: how long they waited until the run had committed past them."""
    runs = read_table(spark, tables_dir, "job_runs")
    ranges = reuse(_ranges(spark, tables_dir, runs))
    read = records_read(ranges, topic_records(spark, tables_dir, None, ["timestamp"]))
    times = processing_times(read, first_commits(runs, ranges, read_table(spark, tables_dir, "consumer_commits")), tasks=tasks_for(ranges))
    delay: Column = F.unix_micros("processed_at") - F.unix_micros("timestamp")
    return delay_report(times.select("run_id", "topic", F.date_trunc("hour", "timestamp").alias("hour"), delay.alias("delay_us")), ["run_id", "topic", "hour"])


def rewritten_messages(runs: DataFrame, ranges: DataFrame, records: DataFrame, literals: DataFrame) -> DataFrame:
    """The upper-cased messages of every run: one per record it read, and its literal messages at each start."""
    outputs = runs.select("run_id", "job_name", "output_topic")
    texts = records_read(ranges, records).select(*_RUN, "offset", decode_utf8("value").alias("value"))
    started = outputs.join(literals.select("job_name", F.col("pos").cast("int").alias("pos"), "value"), "job_name")
    messages = texts.join(outputs, "run_id").unionByName(started, allowMissingColumns=True)
    return messages.select("run_id", "output_topic", *PARTITION, "offset", "pos", upper_text("value").alias("value"))


def capitalize_output_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lost output topics of the upper-casing job again, with the repeats and losses of its restarts.

    The keyless records stand in a new shared folder, one directory for each
    output topic and run; what is returned is read back from there.
    """
    runs = read_table(spark, tables_dir, "job_runs").where("job_name = 'capitalize'")
    records = topic_records(spark, tables_dir, None, ["value"])
    messages = rewritten_messages(runs, _ranges(spark, tables_dir, runs), records, read_table(spark, tables_dir, "seed_messages"))
    path = new_shared_path(spark, "rebuilt-topics")
    source = F.struct("run_id", *PARTITION, "offset", "pos").alias("source")
    write_folder(messages.select(F.col("output_topic").alias("topic"), F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), source), path)
    return spark.read.parquet(path).select(
        "source.run_id", F.col("topic").alias("output_topic"), *(f"source.{c}" for c in (*PARTITION, "offset", "pos")), decode_utf8("value").alias("value")
    )


# Reference SQL (DuckDB dialect, tables as views named after them) stating what
# the functions above return; tests compare each function with it.

_READ_SQL = """
WITH rp AS (
    SELECT r.run_id, r.job_name, r.group_id, r.start_mode, r.started_at, r.stopped_at, r.output_topic, p.topic, p.partition
    FROM (SELECT *, unnest(input_topics) AS topic FROM job_runs) r
    JOIN (SELECT DISTINCT topic, partition FROM partition_snapshots) p USING (topic)
),
sb AS (
    SELECT rp.run_id, rp.topic, rp.partition,
        coalesce(arg_min(s.log_start_offset, s.snapshot_ts) FILTER (WHERE s.snapshot_ts >= rp.started_at),
                 arg_max(s.log_start_offset, s.snapshot_ts)) AS log_start_offset,
        coalesce(arg_min(s.end_offset, s.snapshot_ts) FILTER (WHERE s.snapshot_ts >= rp.started_at),
                 arg_max(s.end_offset, s.snapshot_ts)) AS end_offset,
        coalesce(arg_min(s.end_offset, s.snapshot_ts) FILTER (WHERE s.snapshot_ts >= rp.stopped_at),
                 arg_max(s.end_offset, s.snapshot_ts)) AS to_offset
    FROM rp JOIN partition_snapshots s USING (topic, partition) GROUP BY ALL
),
cm AS (
    SELECT rp.run_id, rp.topic, rp.partition, arg_max(c.committed_offset, (c.commit_ts, c.commit_id)) AS committed_offset
    FROM rp JOIN consumer_commits c USING (group_id, topic, partition)
    WHERE c.commit_ts <= rp.started_at GROUP BY ALL
),
rg AS (
    SELECT rp.*, sb.to_offset,
        CASE rp.start_mode WHEN 'earliest' THEN sb.log_start_offset WHEN 'latest' THEN sb.end_offset
             ELSE greatest(coalesce(cm.committed_offset, sb.end_offset), sb.log_start_offset) END AS from_offset
    FROM rp JOIN sb USING (run_id, topic, partition) LEFT JOIN cm USING (run_id, topic, partition)
),
o AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM topic_log),
rd AS (
    SELECT rg.run_id, rg.job_name, rg.group_id, rg.started_at, rg.stopped_at, rg.output_topic, o.*
    FROM rg JOIN o ON o.topic = rg.topic AND o.partition = rg.partition AND o."offset" >= rg.from_offset AND o."offset" < rg.to_offset
)
"""

PROCESSING_DELAY_SQL = _READ_SQL + """
, d AS (
    SELECT rd.run_id, rd.topic, rd.partition, rd."offset", rd.timestamp,
           min(epoch_us(c.commit_ts)) - epoch_us(rd.timestamp) AS delay_us
    FROM rd LEFT JOIN consumer_commits c
      ON c.group_id = rd.group_id AND c.topic = rd.topic AND c.partition = rd.partition AND c.committed_offset > rd."offset"
     AND c.commit_ts > rd.started_at AND (rd.stopped_at IS NULL OR c.commit_ts <= rd.stopped_at)
    GROUP BY rd.run_id, rd.topic, rd.partition, rd."offset", rd.timestamp
)
SELECT run_id, topic, date_trunc('hour', timestamp) AS hour, count(*) AS n_records, count(*) - count(delay_us) AS n_unprocessed,
       quantile_disc(delay_us, 0.5) AS median_us, quantile_disc(delay_us, 0.99) AS p99_us, max(delay_us) AS max_us
FROM d GROUP BY ALL
"""
