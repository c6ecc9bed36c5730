"""A current-offsets table: the latest commit per consumer group and partition.

Commits arrive in batches. Merging keeps, per ``(group_id, topic,
partition)``, the commit with the largest ``commit_ts`` (ties: larger
``commit_id``), even when its offset is lower (a reset). The rule is a
maximum, so merging in any order, in any batches, or merging a batch twice
gives the same table, and an older commit never replaces a newer one.

On disk the table is a folder of numbered Parquet versions; a merge reads
the newest version, combines it with the batch and writes the next one, so
a reader never sees a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.session import new_shared_path
from runnel.sources.offsets import latest_commits
from runnel.sources.tables import read_table
from runnel.sources.versions import read_newest, write_next

KEY = ["group_id", "topic", "partition"]
COLUMNS = ["group_id", "topic", "partition", "committed_offset", "commit_ts", "commit_id", "metadata"]


def merge_commits(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The merged table: the latest commit per key over ``current`` and ``batch``."""
    both = batch.select(*COLUMNS) if current is None else current.select(*COLUMNS).unionByName(batch.select(*COLUMNS))
    return latest_commits(both, KEY).select(*COLUMNS)


def upsert(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of commits into the table at ``path`` and return the new version."""
    return write_next(spark, path, merge_commits(read_newest(spark, path), batch))


def committed_offsets_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every commit into a new current-offsets table in the shared folder and read it."""
    return upsert(spark, new_shared_path(spark, "current-offsets"), read_table(spark, tables_dir, "consumer_commits"))


# Reference SQL (DuckDB dialect, tables as views named after them) stating what
# the functions above return; tests compare each function with it.

COMMITTED_OFFSETS_UPSERT_SQL = """
SELECT group_id, topic, partition, committed_offset, commit_ts, commit_id, metadata
FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                 ORDER BY commit_ts DESC, commit_id DESC) AS rn
    FROM consumer_commits
) WHERE rn = 1
"""
