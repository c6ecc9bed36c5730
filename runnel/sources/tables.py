"""Reading the Parquet tables a deployment keeps next to each other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters push down into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Names inside the folder ``path``, in whatever store Spark reads; empty if there is none."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in store.listStatus(folder)) if store.exists(folder) else []
