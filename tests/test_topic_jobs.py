"""Text jobs over the topic archive against plain-Python computations.

The expected results decode bytes with Python's UTF-8 'replace' rule and
upper-case with ``str.upper``; both follow the Unicode definitions.
"""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from runnel.plans import feed_reports as feedr
from runnel.plans import topic_jobs, topic_reports

PREFIX = "Evaluated these states "


def _records(tables, topics=None):
    t = pq.read_table(os.path.join(tables, "topic_log.parquet")).to_pylist()
    seen = {}
    for r in t:
        if topics is not None and r["topic"] not in topics:
            continue
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _seeds(tables, job):
    rows = pq.read_table(os.path.join(tables, "seed_messages.parquet")).to_pylist()
    return sorted((r for r in rows if r["job_name"] == job), key=lambda r: r["pos"])


def _ts(x):
    return x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_capitalize_job(spark, tables):
    recs = _records(tables, {"svc.status", "svc.status.replay"})
    want = collections.Counter((r["topic"], r["partition"], r["offset"], None, None if r["value"] is None else _text(r["value"]).upper()) for r in recs)
    want.update((None, None, None, s["pos"], s["value"].upper()) for s in _seeds(tables, "capitalize"))
    got = collections.Counter(tuple(r) for r in topic_jobs.capitalize_job(spark, tables).collect())
    assert got == want


def test_window_concat_job(spark, tables):
    recs = [r for r in _records(tables, {"svc.status"}) if r["value"] is not None]
    first = min(_ts(r["timestamp"]) for r in recs)
    items = [(_ts(r["timestamp"]), 1, 0, r["partition"], r["offset"], _text(r["value"])) for r in recs]
    items += [(first, 0, s["pos"], 0, 0, s["value"]) for s in _seeds(tables, "window_concat")]
    items.sort()
    win = collections.OrderedDict()
    for it in items:
        us = int((it[0] - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        start = us - us % 10_000_000
        n, v = win.get(start, (0, ""))
        win[start] = (n + 1, v + it[5])
    got = {
        int((r["window_start"] - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000): (r["n_items"], r["value"])
        for r in topic_jobs.window_concat_job(spark, tables).collect()
    }
    assert got == dict(win)


def _global_texts(tables, topic="svc.status", records=None):
    recs = records if records is not None else _records(tables, {topic})
    recs = [r for r in recs if r["value"] is not None]
    recs.sort(key=lambda r: (_ts(r["timestamp"]), r["partition"], r["offset"]))
    return [_text(r["value"]) for r in recs]


def test_global_longest_runs(spark, tables):
    texts = _global_texts(tables)
    pos = brute.positions(texts)
    rs = {j: r for j, _, r in pos}
    n = len(texts)
    want = sorted(
        (rs[j], j, j - rs[j] + 1, PREFIX + ":".join(texts[rs[j] - 1 : j]))
        for j in range(1, n + 1)
        if j == n or rs[j + 1] > rs[j]
    )
    got = sorted(tuple(r) for r in topic_jobs.global_longest_runs(spark, tables).collect())
    assert got == want


def _latest_records(tables, start):
    snaps = pq.read_table(os.path.join(tables, "partition_snapshots.parquet")).to_pylist()
    by_part = collections.defaultdict(list)
    for s in snaps:
        if s["topic"] == "svc.status":
            by_part[s["partition"]].append(s)
    starts = {}
    for p, ss in by_part.items():
        ss.sort(key=lambda s: (_ts(s["snapshot_ts"]), s["snapshot_id"]))
        after = [s for s in ss if _ts(s["snapshot_ts"]) >= start]
        starts[p] = (after[0] if after else ss[-1])["end_offset"]
    recs = _records(tables, {"svc.status"})
    return [r for r in recs if r["partition"] not in starts or r["offset"] >= starts[r["partition"]]]


@pytest.mark.parametrize("job", ["followed", "distinct"])
def test_pattern_jobs(spark, tables, job):
    start = dt.datetime(2026, 3, 2, 6) if job == "followed" else dt.datetime(2026, 3, 4)
    texts = _global_texts(tables, records=_latest_records(tables, start))
    n = len(texts)
    pairs = brute.all_distinct_slices(texts)
    if job == "followed":
        pairs = [(i, j) for i, j in pairs if i < j < n]
        out = topic_jobs.followed_runs_job(spark, tables)
    else:
        out = topic_jobs.distinct_runs_job(spark, tables)
    want = sorted((i, j, PREFIX + ":".join(texts[i - 1 : j])) for i, j in pairs)
    assert sorted(tuple(r) for r in out.collect()) == want


def test_decode_validation_and_encode(spark, tables):
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in _records(tables)}
    dec = {(r["topic"], r["partition"], r["offset"]): r for r in topic_reports.topic_decode(spark, tables).collect()}
    assert dec.keys() == recs.keys()
    val = {(r["topic"], r["partition"], r["offset"]): r["reasons"] for r in topic_reports.topic_validation(spark, tables).collect()}
    enc = {(r["source_topic"], r["source_partition"], r["source_offset"]): r for r in topic_reports.topic_sink_encode(spark, tables).collect()}
    for k, r in recs.items():
        v = r["value"]
        text = _text(v)
        assert dec[k]["text"] == text and dec[k]["key_text"] == _text(r["key"])
        ok = None
        if v is not None:
            try:
                bytes(v).decode("utf-8")
                ok = True
            except UnicodeDecodeError:
                ok = False
        assert dec[k]["valid_utf8"] == ok
        reasons = []
        if r["timestampType"] not in (0, 1):
            reasons.append("bad_timestamp_type")
        if v is not None and len(v) == 0:
            reasons.append("empty_value")
        if r["key"] is not None:
            try:
                bytes(r["key"]).decode("utf-8")
            except UnicodeDecodeError:
                reasons.append("malformed_key")
        if ok is False:
            reasons.append("malformed_utf8")
        if v is None:
            reasons.append("null_value")
        assert val.get(k, []) == reasons
        e = enc[k]
        assert e["topic"] == "svc.status.upper" and e["key"] is None
        assert (None if e["value"] is None else bytes(e["value"])) == (None if text is None else text.encode("utf-8"))
        assert e["changed"] == (ok is False)


def test_first_char_and_union(spark, tables):
    recs = _records(tables)
    want = collections.Counter((r["topic"], None if r["value"] is None else _text(r["value"])[:1]) for r in recs)
    got = {(r["topic"], r["first_char"]): r["n_records"] for r in topic_reports.first_char_counts(spark, tables).collect()}
    assert got == dict(want)
    union = topic_reports.union_all(spark, tables).collect()
    n_a = sum(1 for r in recs if r["topic"] == "svc.status")
    n_b = sum(1 for r in recs if r["topic"] == "svc.status.replay")
    assert len(union) == n_a + n_b + len(_seeds(tables, "capitalize"))


def test_approximate_reports_within_bounds(spark, tables):
    recs = _records(tables, {"svc.status"})
    per_hour = collections.defaultdict(lambda: [0, set()])
    windows = collections.Counter()
    for r in recs:
        us = int((_ts(r["timestamp"]) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        h = per_hour[us - us % 3_600_000_000]
        h[0] += 1
        if r["key"] is not None:
            h[1].add(bytes(r["key"]))
        windows[us - us % 10_000_000] += 1
    for r in topic_reports.approx_distinct_keys_per_hour(spark, tables).collect():
        us = int((r["hour_start"] - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        n, keys = per_hour[us]
        assert r["n_records"] == n
        assert abs(r["n_keys"] - len(keys)) <= 0.05 * len(keys)
    sizes = sorted(windows.values())
    total = len(sizes)
    for r in topic_reports.window_size_quantiles(spark, tables).collect():
        v, q = r["n_records"], r["level"]
        assert sum(1 for s in sizes if s <= v) >= (q - 0.005) * total
        assert sum(1 for s in sizes if s < v) <= (q + 0.005) * total


def test_uppercase_feed(spark, tables):
    rows = pq.read_table(os.path.join(tables, "status_events.parquet")).to_pylist()
    want = {r["seq"]: (None if r["value"] is None else r["value"].upper()) for r in rows}
    got = {r["seq"]: r["value"] for r in feedr.uppercase(spark, tables).collect()}
    assert got == want


def _device_values(tables):
    rows = pq.read_table(os.path.join(tables, "status_events.parquet")).to_pylist()
    seen = {}
    for r in rows:
        if r["device_id"] is not None and r["value"] is not None:
            seen.setdefault(r["seq"], r)
    per = collections.defaultdict(list)
    for r in sorted(seen.values(), key=lambda r: (_ts(r["ts"]), r["seq"])):
        per[r["device_id"]].append(r["value"])
    return per


def test_group_until_duplicate_readings_on_tables(spark, tables):
    per = _device_values(tables)
    want_all, want_copy = set(), set()
    for d, values in per.items():
        cur, start, g = [], 1, 0
        for j, v in enumerate(values, start=1):
            if v in cur:
                g += 1
                want_all.add((d, g, start, j - 1, True, ":".join(cur)))
                cur, start = [v], j
            else:
                cur.append(v)
        want_all.add((d, g + 1, start, len(values), False, ":".join(cur)))
        members, g = {}, 0
        for j, v in enumerate(values, start=1):
            if v in members:
                g += 1
                want_copy.add((d, g, j - 1, True, ":".join(members)))
                del members[v]
            members[v] = None
        want_copy.add((d, g + 1, len(values), False, ":".join(members)))
    got_all = {tuple(r) for r in feedr.group_until_duplicate_drop_all(spark, tables).collect()}
    got_copy = {tuple(r) for r in feedr.group_until_duplicate_drop_copy(spark, tables).collect()}
    assert got_all == want_all
    assert got_copy == want_copy


def test_keyed_window_concat(spark, tables):
    recs = [r for r in _records(tables, {"svc.status"}) if r["value"] is not None]
    recs.sort(key=lambda r: (_ts(r["timestamp"]), r["partition"], r["offset"]))
    want = {}
    for r in recs:
        text = _text(r["value"])
        us = int((_ts(r["timestamp"]) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        k = (text[:1], us - us % 10_000_000)
        n, v = want.get(k, (0, ""))
        want[k] = (n + 1, v + text)
    got = {
        (r["first_char"], int((r["window_start"] - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)): (r["n_items"], r["value"])
        for r in topic_reports.keyed_window_concat(spark, tables).collect()
    }
    assert got == want


def test_distinct_key_estimate_counts_the_empty_key(spark, tmp_path):
    from runnel.plans.topic_reports import approx_distinct_keys_per_hour

    ts = dt.datetime(2026, 3, 2, 10)
    rows = [(k, b"v", "svc.status", 0, i, ts, 0) for i, k in enumerate([b"", b"a", b"a", None])]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "topic_log.parquet"))
    assert [(r.n_records, r.n_keys) for r in approx_distinct_keys_per_hour(spark, str(tmp_path)).collect()] == [(4, 2)]


def test_merges_work_with_store_addresses_and_numeric_topics(spark, tmp_path):
    from runnel.plans.archive_table import merge_export, read_archive_table
    from runnel.plans.offset_table import upsert
    from runnel.sources.topic import TOPIC_RECORD_SCHEMA

    at = dt.datetime(2026, 3, 2, 10)
    record = {"value": b"v", "topic": "42", "partition": 0, "timestamp": at, "timestampType": 0}
    export = lambda n: spark.createDataFrame([record | {"offset": i} for i in range(n)], TOPIC_RECORD_SCHEMA)
    archive = f"file://{tmp_path}/archive"
    assert [merge_export(spark, archive, export(n)) for n in (2, 5, 5)] == [2, 3, 0]
    assert {r.topic for r in read_archive_table(spark, archive).collect()} == {"42"}
    commit = lambda n: spark.createDataFrame(
        [("g", "42", 0, n, at + dt.timedelta(seconds=n), n, None)],
        "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp, commit_id long, metadata string",
    )
    tables = [upsert(spark, f"file://{tmp_path}/offsets", commit(n)).collect() for n in (1, 3, 2)]
    assert [t[0].committed_offset for t in tables] == [1, 3, 3]


@pytest.mark.parametrize("job", ["capitalize_job", "window_concat_job", "distinct_runs_job", "followed_runs_job", "topic_sink_encode"])
def test_job_messages_are_appended_as_records(spark, sf001, scratch, job):
    from runnel import __main__ as command

    out = f"{scratch}/records"
    for _ in range(2 if job == "capitalize_job" else 1):
        assert command.main([job, "--tables", sf001, "--output", out, "--topic", "svc.out"]) == 0
    records = spark.read.parquet(out)
    assert records.dtypes == [("topic", "string"), ("key", "binary"), ("value", "binary")]
    want = command.jobs()[job](spark, sf001).select(F.col("value").cast("string").alias("value"))
    if job == "capitalize_job":
        want = want.unionByName(want)
    got = records.where("topic = 'svc.out' AND key IS NULL").select(F.col("value").cast("string").alias("value"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
