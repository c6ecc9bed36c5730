"""Session helpers: shipping this package to Python workers, work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED_FLAG = "runnel.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``runnel`` importable in Python workers (like ``--py-files``).

    Needed only by the few operators that run pandas code in tasks. The
    zip is built once per session on the driver and distributed by Spark.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="runnel-pyfiles-")
    target = os.path.join(folder, "runnel.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_FLAG, "true")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` under the session's ``spark.checkpoint.dir``.

    The checkpoint folder is the shared location the cluster names for
    state that must survive executor loss; it must be set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for streaming state")
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    os.makedirs(path, exist_ok=True)
    return path


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A path not yet in use in the shared folder of ``spark.checkpoint.dir``.

    Only where no folder is named, as on a single machine, a new local one is used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="runnel-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once, so that all that follows sees the same rows.

    The frame is written as Parquet to the shared folder named by
    ``spark.checkpoint.dir`` and read back. This cuts its lineage, so a lost
    executor does not replay the shuffles above it, and later steps read only
    the columns they need.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, "reused")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
