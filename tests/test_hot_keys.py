"""Sequences cut into slices give the same rows as whole ones on the tables.

Several slices cut large devices, message keys and the global topic sequence
(ties in time, repeated values,
redelivered copies and null keys included).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from runnel.functions.text import decode_utf8
from runnel.operators import patterns as P
from runnel.plans import sequence
from runnel.plans.sequence import sequence_positions, sequence_runs
from runnel.plans.topic_jobs import GLOBAL_ORDER, raw_records


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _same(a, b):
    cols, x = spark_rows(a)
    _, y = spark_rows(b.select(*cols))
    only_a, only_b = multiset_diff(x, y)
    assert not only_a and not only_b, (only_a[:3], only_b[:3])


def _device_events(spark, tables):
    feed = spark.read.parquet(os.path.join(tables, "status_events.parquet"))
    return feed.filter(F.col("device_id").isNotNull() & F.col("value").isNotNull()).select("seq", "device_id", "ts", "value")


def test_device_runs_sliced_equal_plain(spark, tables):
    ev = _device_events(spark, tables)
    plain = sequence_runs(ev, ["device_id"], ["ts", "seq"], "value", distinct=True, slices=1)
    sliced = sequence_runs(ev, ["device_id"], ["ts", "seq"], "value", distinct=True, slices=7)
    _same(sliced, plain)
    _same(
        P.all_runs(sliced, ["device_id"], value="value", seq="seq"),
        P.all_runs(plain, ["device_id"], value="value", seq="seq"),
    )


def test_global_topic_sequence_sliced_equal_plain(spark, tables):
    recs = raw_records(spark, tables, ["svc.status"]).filter(F.col("value").isNotNull())
    text = recs.select("timestamp", "partition", "offset", decode_utf8("value").alias("value"))
    plain = sequence_runs(text, [], GLOBAL_ORDER, "value", distinct=True, slices=1)
    sliced = sequence_runs(text, [], GLOBAL_ORDER, "value", distinct=True, slices=7)
    _same(sliced, plain)
    pos_plain = sequence_positions(recs.select("partition", "offset", "timestamp"), [], GLOBAL_ORDER, distinct=True, slices=1)
    pos_sliced = sequence_positions(recs.select("partition", "offset", "timestamp"), [], GLOBAL_ORDER, distinct=True, slices=7)
    _same(pos_sliced, pos_plain)


def test_keyed_topic_sequence_sliced_equal_plain(spark, tables):
    recs = raw_records(spark, tables, ["svc.status"]).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    text = recs.select("key", "timestamp", "partition", "offset", decode_utf8("value").alias("value"))
    plain = sequence_runs(text, ["key"], GLOBAL_ORDER, "value", distinct=True, slices=1)
    sliced = sequence_runs(text, ["key"], GLOBAL_ORDER, "value", distinct=True, slices=7)
    _same(sliced, plain)


def test_slices_follow_the_number_of_events(spark, monkeypatch):
    monkeypatch.setattr(sequence, "SLICE_ROWS", 500)
    events = spark.range(20_000).select(F.lit("k").alias("key"), "id", F.lit("OK").alias("value"))
    sizes = [r["count"] for r in sequence.in_slices(events, ["key"], ["id"], None, False).groupBy(sequence.SLICE).count().collect()]
    assert sum(sizes) == 20_000 and len(sizes) > 30 and max(sizes) < 2_000
