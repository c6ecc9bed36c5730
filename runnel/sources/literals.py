"""Literal message lists that jobs add to their input.

Each job's list is an ordered set of rows ``(job_name, pos, value)``. As a
stream the list is a finite source: it is read once and, because the
streaming query checkpoints which files it has consumed, a restarted job
does not emit it again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)


def job_literals(seeds: DataFrame, jobs: str | Iterable[str] | None = None) -> DataFrame:
    """Rows of the chosen jobs' lists (all jobs when None), exactly as stored."""
    if jobs is None:
        return seeds.select("job_name", "pos", "value")
    names = [jobs] if isinstance(jobs, str) else list(jobs)
    return seeds.filter(F.col("job_name").isin(names)).select("job_name", "pos", "value")


def literal_frame(spark: SparkSession, job_name: str, values: Iterable[str]) -> DataFrame:
    """A job's literal list given in code, numbered 1.. in the given order."""
    rows = [(job_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SEED_SCHEMA)


def read_literal_stream(spark: SparkSession, path: str) -> DataFrame:
    """A staged literal list read as a finite file stream."""
    return spark.readStream.schema(SEED_SCHEMA).parquet(path)
