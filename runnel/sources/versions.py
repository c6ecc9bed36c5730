"""Tables kept as a folder of numbered Parquet versions.

Each change writes the next version from the newest one, so a reader never
sees a half-written table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from runnel.sources.tables import folder_entries

_VERSION = re.compile(r"^v(\d{9})$")


def _version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:09d}"


def _begun(spark: SparkSession, path: str) -> list[int]:
    """All versions, with those whose writing broke off."""
    return [int(m.group(1)) for m in map(_VERSION.match, folder_entries(spark, path)) if m]


def read_newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table, or None when there is none."""
    complete = (v for v in reversed(_begun(spark, path)) if "_SUCCESS" in folder_entries(spark, _version_path(path, v)))
    newest = next(complete, None)
    return None if newest is None else spark.read.parquet(_version_path(path, newest))


def write_next(spark: SparkSession, path: str, table: DataFrame) -> DataFrame:
    """Write ``table`` as the next version and read it back."""
    target = _version_path(path, max(_begun(spark, path), default=-1) + 1)
    table.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
