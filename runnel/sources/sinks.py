"""Output records: keyless UTF-8 messages for an output topic or folder.

Results are shaped like Kafka producer records (``topic``, ``key``,
``value`` as bytes) so the same frame can go to a broker or, offline, to a
Parquet folder with that schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_for_topic(df: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Replace the text column ``value`` by its UTF-8 bytes; add ``topic`` and a null ``key``.

    Other columns are kept. Null text stays null.
    """
    return df.withColumn(value, F.encode(F.col(value), "UTF-8")).withColumn("topic", F.lit(topic)).withColumn(
        "key", F.lit(None).cast("binary")
    )


def producer_records(df: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Only the columns a producer writes: ``topic``, ``key``, ``value``."""
    return encode_for_topic(df.select(value), topic, value).select("topic", "key", value)


def write_folder(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append output records to a Parquet folder."""
    df.write.mode(mode).parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str) -> None:
    """Write output records to the broker (needs the Kafka connector)."""
    df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def kafka_stream_writer(df: DataFrame, bootstrap_servers: str, checkpoint: str):
    """A ``DataStreamWriter`` appending records to the broker with a checkpoint."""
    return (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
