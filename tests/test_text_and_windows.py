"""String expressions, window concatenation and the group-until-duplicate readings."""

from __future__ import annotations

import datetime as dt

import random
import pytest
from pyspark.sql import functions as F

from runnel.functions.text import decode_utf8, first_char, render_states, upper_text, valid_utf8
from runnel.functions.time import epoch_window_start, utc_day
from runnel.operators.windows import rollup_concat, window_concat
from runnel.operators import groups as G
from runnel.plans.sequence import sequence_runs


def test_upper_case_walkthrough_and_literals(spark):
    df = spark.createDataFrame(
        [("this is a test",), ("This Is A Test",), ("blah,blah..blah-",), ("asas",), ("sdsdsda",), ("TET",), ("34",)],
        "value string",
    )
    got = [r[0] for r in df.select(upper_text("value")).collect()]
    assert got == ["THIS IS A TEST", "THIS IS A TEST", "BLAH,BLAH..BLAH-", "ASAS", "SDSDSDA", "TET", "34"]


def test_string_edge_cases(spark):
    df = spark.createDataFrame(
        [("straße",), ("ﬁ",), ("",), (None,), ("\U0001F600a",), ("ｗａｒｎ",), (" ok\n",)], "value string"
    )
    rows = df.select(upper_text("value").alias("u"), first_char("value").alias("f")).collect()
    assert [r["u"] for r in rows] == ["STRASSE", "FI", "", None, "\U0001F600A", "ＷＡＲＮ", " OK\n"]
    assert [r["f"] for r in rows] == ["s", "ﬁ", "", None, "\U0001F600", "ｗ", " "]
    again = df.select(upper_text(upper_text("value")).alias("u")).collect()
    assert [r["u"] for r in again] == [r["u"] for r in rows]


def test_decode_replaces_malformed_bytes(spark):
    # Made-up byte strings, deliberately malformed for the test.
    samples = [b"a\xffb", b"\xe2\x82", b"ok", b"", None, b"\xf0\x9f\x98\x80", b"\xc3\x28"]
    df = spark.createDataFrame([(s,) for s in samples], "value binary")
    rows = df.select(decode_utf8("value").alias("t"), valid_utf8("value").alias("ok")).collect()
    for s, r in zip(samples, rows):
        if s is None:
            assert r["t"] is None and r["ok"] is None
        else:
            assert r["t"] == s.decode("utf-8", "replace")
            try:
                s.decode("utf-8")
                assert r["ok"] is True
            except UnicodeDecodeError:
                assert r["ok"] is False


def test_render_states(spark):
    df = spark.createDataFrame([(["OK", "CRITICAL", "WARN"],)], "s array<string>")
    assert df.select(render_states("s")).first()[0] == "Evaluated these states OK:CRITICAL:WARN"


def test_window_alignment_is_epoch_based(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 7, tzinfo=dt.timezone.utc),)], "ts timestamp")
        r = df.select(
            F.unix_micros(epoch_window_start("ts", 10)).alias("w"), utc_day("ts").alias("d")
        ).first()
        assert r["w"] == int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert r["d"] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _alerts_frame(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [
        (2, day + dt.timedelta(seconds=2), "CRITICAL"),
        (1, day + dt.timedelta(seconds=1), "OK"),
        (3, day + dt.timedelta(seconds=9), "WARN"),
        (4, day + dt.timedelta(seconds=10), "x"),
        (5, day + dt.timedelta(seconds=35), "y"),
        (6, day + dt.timedelta(seconds=3), "late"),
    ]
    return spark.createDataFrame(rows, "seq long, ts timestamp, value string")


def test_window_concat_batch_fixture(spark):
    out = window_concat(_alerts_frame(spark), "ts", 10, ["ts", "seq"]).orderBy("window_start").collect()
    assert [(r["value"], r["n_items"]) for r in out] == [("OKCRITICALlateWARN", 4), ("x", 1), ("y", 1)]
    rolled = rollup_concat(window_concat(_alerts_frame(spark), "ts", 10, ["ts", "seq"]), 60).collect()
    assert [(r["value"], r["n_items"]) for r in rolled] == [("OKCRITICALlateWARNxy", 6)]


def test_empty_values_count_but_add_nothing(spark):
    day = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, day, ""), (2, day, "a"), (3, day, "")], "seq long, ts timestamp, value string")
    r = window_concat(df, "ts", 10, ["ts", "seq"]).first()
    assert (r["n_items"], r["value"]) == (3, "a")


GROUPS = {
    "through": (
        ["OK:CRITICAL:WARN", "WARN", "WARN:OK:CRITIAL", "OK:CRITIAL:WARN"],
        "CRITIAL:WARN:OK",
    ),
    "copy": (
        ["OK:CRITICAL:WARN"] * 3 + ["CRITICAL:WARN:OK:CRITIAL", "CRITICAL:OK:CRITIAL:WARN"],
        "CRITICAL:CRITIAL:WARN:OK",
    ),
    "all": (["OK:CRITICAL:WARN", "WARN", "WARN:OK:CRITIAL"], "WARN:OK"),
}

ALERTS = ["OK", "CRITICAL", "WARN", "WARN", "WARN", "OK", "CRITIAL", "WARN", "OK"]


def _device_runs(spark, seqs):
    rows = [
        (k, i, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=i), v) for k, values in seqs.items() for i, v in enumerate(values)
    ]
    ev = spark.createDataFrame(rows, "device_id long, seq long, ts timestamp, value string")
    return sequence_runs(ev, ["device_id"], ["ts", "seq"], "value")


@pytest.mark.parametrize("reading", sorted(GROUPS))
def test_group_until_duplicate_readings(spark, reading):
    runs = _device_runs(spark, {7: ALERTS})
    fn = {"all": G.drop_all_groups, "copy": G.drop_copy_groups, "through": G.drop_through_groups}[reading]
    out = sorted(fn(runs, ["device_id"]).collect(), key=lambda r: r["group_no"])
    assert [r["group_no"] for r in out] == list(range(1, len(out) + 1))
    closed = [r["value"] for r in out if r["closed"]]
    opened = [r["value"] for r in out if not r["closed"]]
    assert (closed, opened) == (GROUPS[reading][0], [GROUPS[reading][1]])


def _drop_all_brute(values):
    groups, cur, start = [], [], 1
    for j, v in enumerate(values, start=1):
        if v in cur:
            groups.append((start, j - 1, True, ":".join(cur)))
            cur, start = [v], j
        else:
            cur.append(v)
    if values:
        groups.append((start, len(values), False, ":".join(cur)))
    return groups


@pytest.mark.parametrize("chunk", [3, 4, 7, 65_536])
def test_drop_all_parallel_chain_matches_sequential(spark, chunk):
    rng = random.Random(chunk)
    seqs = {k: [rng.choice("abcd") for _ in range(n)] for k, n in ((1, 120), (2, 1), (3, 17), (4, 0))}
    seqs = {k: v for k, v in seqs.items() if v}
    out = G.drop_all_groups(_device_runs(spark, seqs), ["device_id"], chunk_rows=chunk).collect()
    for k, values in seqs.items():
        got = sorted((r["group_no"], r["start_pos"], r["end_pos"], r["closed"], r["value"]) for r in out if r["device_id"] == k)
        want = [(g + 1, *grp) for g, grp in enumerate(_drop_all_brute(values))]
        assert got == want


def test_ingestion_time_stamp(spark):
    from runnel.functions.time import stamp_ingestion_time

    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1),)], "timestamp timestamp")
    assert stamp_ingestion_time(df).first()["ingested_at"] == dt.datetime(2026, 3, 2, 1)
    wall = stamp_ingestion_time(df, wall_clock=True).first()["ingested_at"]
    assert wall.year >= 2026 and wall != dt.datetime(2026, 3, 2, 1)
