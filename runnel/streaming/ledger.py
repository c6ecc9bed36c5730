"""Writing the results of micro-batches so that a repeated batch changes nothing.

A micro-batch that fails half-way is run again. Each attempt therefore writes
its tables under a new name. The last thing it writes is a line in the ledger,
and only tables of attempts in the ledger count. A batch that stands in the
ledger is not run again. Nothing is ever deleted: expire tables of attempts
that the ledger doesn't name, and old state, by age.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import folder_entries

ENTRY = "batch_id long, watermark_us long, n_late long"


def new_attempt(batch_id: int) -> str:
    """A name for this attempt; names sort by batch."""
    return f"{batch_id:012d}-{uuid.uuid4().hex}"


def _complete(spark: SparkSession, folder: str, attempt: str) -> bool:
    return "_SUCCESS" in folder_entries(spark, f"{folder}/ledger/{attempt}")


def last_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt that finished the latest batch."""
    names = reversed(folder_entries(spark, f"{folder}/ledger"))
    return next((name for name in names if _complete(spark, folder, name)), None)


def enter(spark: SparkSession, folder: str, attempt: str, watermark_us: int | None, n_late: int) -> None:
    """Make the tables of ``attempt`` count, with the watermark after the batch and the late rows it dropped."""
    batch_id = int(attempt.split("-")[0])
    line = spark.range(1).select(
        F.lit(batch_id).cast("long").alias("batch_id"), F.lit(watermark_us).cast("long").alias("watermark_us"), F.lit(n_late).cast("long").alias("n_late")
    )
    line.write.parquet(f"{folder}/ledger/{attempt}")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each finished batch: its id, the watermark after it and how many late rows it dropped."""
    names = [n for n in folder_entries(spark, f"{folder}/ledger") if _complete(spark, folder, n)]
    return spark.read.schema(ENTRY).parquet(*(f"{folder}/ledger/{n}" for n in names)) if names else spark.createDataFrame([], ENTRY)


def read_results(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """What all finished batches have written to ``table``."""
    names = [n for n in folder_entries(spark, f"{folder}/ledger") if _complete(spark, folder, n)]
    return spark.read.schema(schema).parquet(*(f"{folder}/{table}/{n}" for n in names)) if names else spark.createDataFrame([], schema)
