"""Physical plans: built-in expressions only, work spread over tasks, order-free results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from runnel.plans import feed_reports as feedr
from runnel.plans import topic_jobs, topic_reports
from runnel.plans.sequence import sequence_runs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        topic_jobs.capitalize_job,
        topic_jobs.window_concat_job,
        topic_reports.topic_decode,
        topic_reports.topic_validation,
        topic_reports.consumer_lag,
        topic_reports.run_coverage,
        topic_reports.offset_gaps,
        feedr.run_start_positions,
        feedr.ordered_concat,
        feedr.window_concat_stream,
    ],
)
def test_batch_plans_have_no_python(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_hot_keys_are_not_gathered_into_one_partition(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/status_events.parquet")
    ev = feed.filter(F.col("device_id").isNotNull() & F.col("value").isNotNull()).select("seq", "device_id", "ts", "value")
    runs = sequence_runs(ev, ["device_id"], ["ts", "seq"], "value", distinct=True, slices=7)
    plan = _plan(runs)
    assert "SinglePartition" not in plan
    assert "hashpartitioning(device_id" in plan and "_slice" in plan
    # The global sequence: events are spread by slice; only the per-slice
    # summary (one row per slice) is ordered in one partition.
    text = ev.select("ts", "seq", "value")
    glob = sequence_runs(text, [], ["ts", "seq"], "value", distinct=True, slices=7)
    plan = _plan(glob)
    assert "hashpartitioning(_sequence_key" in plan and "_slice" in plan


def test_results_do_not_depend_on_input_order(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/status_events.parquet")
    ev = feed.filter(F.col("device_id").isNotNull() & F.col("value").isNotNull()).select("seq", "device_id", "ts", "value")
    a = sequence_runs(ev, ["device_id"], ["ts", "seq"], "value", distinct=True)
    b = sequence_runs(ev.repartition(7).orderBy(F.rand(3)), ["device_id"], ["ts", "seq"], "value", distinct=True)
    _, x = spark_rows(a.select("seq", "pos", "prev_pos", "run_start"))
    _, y = spark_rows(b.select("seq", "pos", "prev_pos", "run_start"))
    assert multiset_diff(x, y) == ([], [])
