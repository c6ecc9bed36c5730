"""A compacted topic: the latest record of each key, from which jobs can start without the full history.

The latest record of a key is the one with the largest offset in its
partition. A null value there deletes the key. The stored table keeps these
delete markers, so an older export that is merged later can't bring a deleted
key back; readers do not see them. As the rule is a maximum, exports may be
merged in any order and more than once.

On disk the table is a folder of numbered versions, of which readers take the
newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.session import new_shared_path
from runnel.sources.tables import read_table
from runnel.sources.versions import read_newest, write_next

KEY = ["topic", "partition", "key"]
COLUMNS = [*KEY, "offset", "timestamp", "value"]


def latest_of_each_key(records: DataFrame) -> DataFrame:
    """The latest record of every key, delete markers included; records without a key are left out."""
    latest = F.max(F.struct("offset", "timestamp", "value")).alias("latest")
    return records.where("key IS NOT NULL").groupBy(*KEY).agg(latest).select(*KEY, "latest.*")


def merge_export(spark: SparkSession, path: str, export: DataFrame) -> None:
    """Let the newer records of ``export`` replace or delete those of the table at ``path``."""
    current, rows = read_newest(spark, path), export.select(*COLUMNS)
    write_next(spark, path, latest_of_each_key(rows if current is None else current.select(*COLUMNS).unionByName(rows)))


def current_values(spark: SparkSession, path: str) -> DataFrame:
    """The keys that are not deleted, each with its latest record."""
    return read_newest(spark, path).select(*COLUMNS).where("value IS NOT NULL")


def topic_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the whole archive into a new table in the shared folder and read its current values."""
    path = new_shared_path(spark, "compacted-topic")
    merge_export(spark, path, read_table(spark, tables_dir, "topic_log"))
    return current_values(spark, path)


# Reference SQL (DuckDB dialect, tables as views named after them) stating what
# the function above returns; tests compare it with this.

TOPIC_COMPACTION_SQL = """
SELECT topic, partition, key, "offset", timestamp, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS newest
    FROM topic_log WHERE key IS NOT NULL
) WHERE newest = 1 AND value IS NOT NULL
"""
