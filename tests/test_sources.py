"""Source and sink helpers: broker options, literal lists, output records, table writers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from runnel.plans import feed_reports, topic_reports
from runnel.sources.literals import literal_frame
from runnel.sources.sinks import encode_for_topic, producer_records, write_folder
from runnel.sources.tables import read_table
from runnel.sources.topic import kafka_options, read_archive


def test_kafka_options_for_each_start_mode():
    opts = kafka_options("broker:9092", ["svc.status", "svc.status.replay"], group_id="grp-upper", starting_offsets="latest")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "svc.status,svc.status.replay",
        "startingOffsets": "latest",
        "kafka.group.id": "grp-upper",
    }
    assert "kafka.group.id" not in kafka_options("b:1", ["t"])


def test_literal_list_keeps_order_and_repeats(spark):
    # A made-up literal list for the test, with a repeat, an empty string and a ligature.
    rows = literal_frame(spark, "job", ["b", "a", "b", "", "ﬁ"]).orderBy("pos").collect()
    assert [(r["pos"], r["value"]) for r in rows] == [(1, "b"), (2, "a"), (3, "b"), (4, ""), (5, "ﬁ")]


def test_output_records_round_trip_through_a_folder(spark, scratch):
    df = spark.createDataFrame([("straße",), ("",), (None,)], "value string")
    out = os.path.join(scratch, "out")
    write_folder(producer_records(df, "svc.status.upper"), out)
    back = read_archive(spark, out).select("topic", "key", "value").collect()
    got = sorted(((r["topic"], r["key"], None if r["value"] is None else bytes(r["value"]).decode("utf-8")) for r in back), key=str)
    assert got == sorted([("svc.status.upper", None, "straße"), ("svc.status.upper", None, ""), ("svc.status.upper", None, None)], key=str)
    assert encode_for_topic(df, "t").columns == ["value", "topic", "key"]


def test_validated_and_ingested_tables(spark, sf001, scratch):
    log = read_table(spark, sf001, "topic_log")
    counts = topic_reports.write_validated(log.distinct(), os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine"))
    clean = spark.read.parquet(os.path.join(scratch, "clean")).count()
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    assert clean + quarantined == log.select("topic", "partition", "offset").distinct().count()
    assert {r["reason"] for r in counts.collect()} <= set(topic_reports.VALIDATION_CHECKS)
    ingested = feed_reports.status_feed_ingest(spark, sf001)
    feed_reports.write_ingested(ingested, os.path.join(scratch, "feed"), os.path.join(scratch, "late"))
    late = spark.read.parquet(os.path.join(scratch, "late")).agg(F.sum("n_late"), F.sum("n_rows")).first()
    assert late[0] == ingested.filter("late").count() and late[1] == ingested.count()


def test_streaming_settings_stay_with_the_started_query(spark):
    from runnel.streaming.jobs import query_conf

    before = spark.conf.get("spark.sql.shuffle.partitions")
    had = spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple", None)
    with query_conf(spark, state_partitions=3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple") == "false"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple", None) == had
