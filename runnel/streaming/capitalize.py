"""The upper-casing job as a stream that writes keyless records, each message once.

An archive delivers records at least once, so copies may land in any later
batch. What has been written is remembered as intervals of offsets for each
partition. They merge as gaps fill, so the state grows with the gaps in the
offsets, and by one interval for every ``CHUNK`` offsets, not with the records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.functions.text import decode_utf8, upper_text
from runnel.session import reuse
from runnel.sources.literals import read_literal_stream
from runnel.sources.sinks import producer_records
from runnel.sources.topic import RECORD_ID, read_archive_stream
from runnel.streaming.ledger import enter, last_attempt, new_attempt, read_results

#: Offsets of one partition that share a task, and the longest interval.
CHUNK = 65_536
MESSAGES = "topic string, partition int, offset long, pos int, value string"
RECORDS = "topic string, key binary, value binary"
_PART = ["topic", "partition", "chunk"]


def unseen_records(records: DataFrame, seen: DataFrame) -> DataFrame:
    """One row for each of ``records`` whose offset lies in no interval ``topic, partition, chunk, offset, last`` of ``seen``."""
    new = records.dropDuplicates(RECORD_ID).withColumns({"chunk": F.floor(F.col("offset") / CHUNK), "last": F.lit(None).cast("long")})
    both = new.unionByName(seen.select(*_PART, "offset", "last"), allowMissingColumns=True)
    in_order = Window.partitionBy(*_PART).orderBy("offset", F.col("last").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    covered = F.coalesce(F.last("last", ignorenulls=True).over(in_order) >= F.col("offset"), F.lit(False))
    return both.withColumn("covered", covered).where("last IS NULL AND NOT covered").select(records.columns)


def with_intervals(seen: DataFrame, records: DataFrame) -> DataFrame:
    """``seen`` with the offsets of ``records`` added; intervals that touch become one."""
    chunk, offset = F.floor(F.col("offset") / CHUNK).alias("chunk"), F.col("offset")
    steps = seen.select(*_PART, "offset", "last").unionByName(records.select("topic", "partition", chunk, offset, offset.alias("last")))
    in_order = Window.partitionBy(*_PART).orderBy("offset", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.withColumn("begins", F.coalesce((F.col("offset") > reached + 1).cast("int"), F.lit(1)))
    steps = steps.withColumn("island", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return steps.groupBy(*_PART, "island").agg(F.min("offset").alias("offset"), F.max("last").alias("last")).drop("island")


def write_batch(spark: SparkSession, folder: str, batch_id: int, rows: DataFrame, output_topic: str) -> None:
    """Write the messages of one batch that no earlier one has written; a repeated batch changes nothing.

    ``rows`` has ``topic, partition, offset, value`` of records or ``pos, value`` of
    literal messages, the value as text; null values stay null.
    """
    before = last_attempt(spark, folder)
    if before and int(before.split("-")[0]) >= batch_id:
        return
    attempt, rows = new_attempt(batch_id), reuse(rows)
    nothing = "topic string, partition int, chunk long, offset long, last long"
    seen = spark.read.schema(nothing).parquet(f"{folder}/seen/{before}") if before else spark.createDataFrame([], nothing)
    new = unseen_records(rows.where("pos IS NULL"), seen)
    messages = reuse(new.unionByName(rows.where("pos IS NOT NULL")).withColumn("value", upper_text("value")))
    messages.write.parquet(f"{folder}/messages/{attempt}")
    producer_records(messages, output_topic).write.parquet(f"{folder}/records/{attempt}")
    with_intervals(seen, messages.where("pos IS NULL")).write.parquet(f"{folder}/seen/{attempt}")
    enter(spark, folder, attempt, None, 0)


def capitalize_stream(
    spark: SparkSession,
    archive_dir: str,
    literal_dir: str,
    folder: str,
    topics: list[str],
    output_topic: str,
    job_name: str = "capitalize",
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    write: Callable[[SparkSession, str, int, DataFrame, str], None] = write_batch,
) -> StreamingQuery:
    """Start the job over the archive landing in ``archive_dir`` and the literal messages in ``literal_dir``.

    Messages, output records and progress are kept in ``folder``; started again
    with the same one, the job goes on where it stopped. ``write`` takes in a batch.
    """
    records = read_archive_stream(spark, archive_dir, max_files_per_trigger).where(F.col("topic").isin(topics))
    rows = records.select(*RECORD_ID, F.lit(None).cast("int").alias("pos"), decode_utf8("value").alias("value"))
    literals = read_literal_stream(spark, literal_dir).where(F.col("job_name") == job_name).select(F.col("pos").cast("int").alias("pos"), "value")
    writer = rows.unionByName(literals, allowMissingColumns=True).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.foreachBatch(lambda batch, batch_id: write(batch.sparkSession, folder, batch_id, batch, output_topic))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def written_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All messages so far with the record or the literal position they come from."""
    return read_results(spark, folder, "messages", MESSAGES)


def output_records(spark: SparkSession, folder: str) -> DataFrame:
    """What a reader finds in the output topic: keyless records, each message once."""
    return read_results(spark, folder, "records", RECORDS)
