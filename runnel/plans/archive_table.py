"""A deduplicated topic archive kept as a Parquet table.

Exports of the topic arrive at least once, so the same record can come in
several exports. The table holds each (topic, partition, offset) once:
writing it deduplicates, and merging a later export appends only the
records the table does not hold yet (an anti-join on the record id), so
merging the same export twice changes nothing.

The table is partitioned by topic and partition. A merge reads back only
the directories and offset ranges the export covers: the export's offset
range per topic partition (one small row each) becomes a filter that Spark
turns into directory pruning and row-group skipping, so a merge costs about
the size of the export, not of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import folder_entries
from runnel.sources.topic import RECORD_ID, TOPIC_RECORD_SCHEMA, distinct_records

COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]
LAYOUT = ["topic", "partition"]


def write_archive(records: DataFrame, path: str) -> None:
    """Write the deduplicated records as a new table, partitioned by topic."""
    distinct_records(records.select(*COLUMNS)).write.mode("errorifexists").partitionBy(*LAYOUT).parquet(path)


def merge_export(spark: SparkSession, path: str, export: DataFrame) -> int:
    """Append the export's records that the table lacks; return how many were added."""
    if not folder_entries(spark, path):
        write_archive(export, path)
        return read_archive_table(spark, path).count()
    export = distinct_records(export.select(*COLUMNS)).cache()
    spans = export.groupBy(*LAYOUT).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    if not spans:
        export.unpersist()
        return 0
    covered = F.lit(False)
    for s in spans:
        covered = covered | (
            (F.col("topic") == s["topic"]) & (F.col("partition") == s["partition"]) & F.col("offset").between(s["lo"], s["hi"])
        )
    current = read_archive_table(spark, path).filter(covered).select(*RECORD_ID)
    fresh = export.join(current, RECORD_ID, "left_anti").cache()
    added = fresh.count()
    if added:
        fresh.write.mode("append").partitionBy(*LAYOUT).parquet(path)
    fresh.unpersist()
    export.unpersist()
    return added


def read_archive_table(spark: SparkSession, path: str) -> DataFrame:
    """The archive table with the topic-record columns in their usual order."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path).select(*COLUMNS)

