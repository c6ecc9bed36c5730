"""Topic records: the archive of a partitioned log, and live topics.

A topic record has the layout Spark's Kafka source produces (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``, ``headers``). The archive is an at-least-once export, so
the same record (equal topic, partition and offset) can be stored several
times; :func:`distinct_records` keeps one copy. Producer retries are
different records: they repeat key, value and timestamp at a new offset and
are kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runnel.functions.text import decode_utf8

RECORD_ID = ["topic", "partition", "offset"]

TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.BinaryType()),
                    ]
                )
            ),
        ),
    ]
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archived topic export with the fixed topic-record schema."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def read_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read topic-record files as they land in ``path``, as a stream."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_options(
    bootstrap_servers: str,
    topics: Iterable[str],
    group_id: str | None = None,
    starting_offsets: str = "earliest",
) -> dict[str, str]:
    """Options for ``spark.readStream.format('kafka')`` reading ``topics``.

    ``starting_offsets`` is ``earliest`` (replay everything retained),
    ``latest`` (only records appended after start-up) or a JSON offset map.
    A restarted query resumes from its checkpoint, not from these offsets.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    if group_id is not None:
        opts["kafka.group.id"] = group_id
    return opts


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Live topic records from a broker (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def for_topics(records: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Keep the records of ``topics`` (all when None); pushed into the scan."""
    if topics is None:
        return records
    return records.filter(F.col("topic").isin(list(topics)))


def distinct_records(records: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per record: archive copies of (topic, partition, offset) once.

    Copies are identical in every column, so projecting the needed
    ``columns`` (all when None) and taking distinct rows keeps one copy per
    record. That is a hash aggregation with map-side combining, and the
    scan reads only the projected columns.
    """
    if columns is None:
        return records.distinct()
    cols = list(dict.fromkeys([*RECORD_ID, *columns]))
    return records.select(*cols).distinct()



def with_text(records: DataFrame, name: str = "text") -> DataFrame:
    """Add the record value decoded as UTF-8 (U+FFFD for malformed bytes)."""
    return records.withColumn(name, decode_utf8("value"))

