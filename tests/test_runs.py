"""Run positions and the pattern variants against brute-force enumeration.

Inputs are small sequences built here, including ties in time, repeated
values, case and white-space variants, and keys far longer than the slice
size so the sliced (hot-key) plan is exercised as well as the plain one.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from runnel.operators import patterns as P
from runnel.plans.sequence import sequence_positions, sequence_runs

BASE = dt.datetime(2026, 3, 2)
SCHEMA = "k long, seq long, ts timestamp, value string"

# The alert list a pattern job declares, and the same list with the values
# that follow it in the job's commented-out continuation.
ALERTS = ["OK", "CRITICAL", "WARN", "WARN", "WARN", "OK", "CRITIAL", "WARN", "OK"]
ALERTS_LONG = ALERTS + ["WARN", "OK", "CRITICAL", "OK", "WARN", "CRITICAL", "WARN", "OK"]


def _frame(spark, seqs: dict[int, list[str]], tie_every: int = 1):
    rows = []
    for k, values in seqs.items():
        for i, v in enumerate(values):
            rows.append((k, i, BASE + dt.timedelta(seconds=i // tie_every), v))
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def _pairs(df, cols=("k", "start_pos", "end_pos")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _expected(values, kind):
    pos = brute.positions(values)
    n = len(values)
    allr = brute.all_distinct_slices(values)
    rs = {j: r for j, _, r in pos}
    if kind == "all":
        return allr
    if kind == "followed":
        return [(i, j) for i, j in allr if i < j < n]
    if kind == "skip_start":
        return [(i, j) for i, j in allr if i <= (rs[n] if n else 0)]
    if kind == "skip_middle":
        return [(i, j) for i, j in allr if j == i + 1 and j < n]
    if kind == "longest":
        return [(rs[j], j) for j in range(1, n + 1) if j == n or rs[j + 1] > rs[j]]
    raise ValueError(kind)


@pytest.mark.parametrize("slices", [1, 6])
def test_alert_fixture_counts(spark, slices):
    runs = sequence_runs(_frame(spark, {1: ALERTS}), ["k"], ["ts", "seq"], "value", slices=slices)
    got = {r["pos"]: (r["prev_pos"], r["run_start"]) for r in runs.collect()}
    assert [got[j][0] for j in range(1, 10)] == [0, 0, 0, 3, 4, 1, 0, 5, 6]
    assert [got[j][1] for j in range(1, 10)] == [1, 1, 1, 4, 5, 5, 5, 6, 7]
    assert len(P.all_runs(runs, ["k"]).collect()) == 19
    assert len(P.followed_runs(runs, ["k"]).collect()) == 8
    assert len(P.skip_to_start_runs(runs, ["k"]).collect()) == 16
    assert len(P.skip_to_middle_runs(runs, ["k"]).collect()) == 5
    rendered = {
        (r["start_pos"], r["end_pos"]): r["value"]
        for r in P.followed_runs(runs, ["k"], value="value").collect()
    }
    assert rendered[(1, 3)] == "Evaluated these states OK:CRITICAL:WARN"
    first = {
        (r["start_pos"], r["end_pos"]): r["value"]
        for r in P.followed_runs(runs, ["k"], value="value", only_first_state=True).collect()
    }
    assert first[(1, 3)] == "Evaluated these states OK"


@pytest.mark.parametrize(
    "values, counts",
    [
        (["a"], (1, 0, 1, 0)),
        (["a", "a", "a"], (3, 0, 3, 0)),
        (["a", "A"], (3, 0, 2, 0)),
        (["a", "b", "c"], (6, 1, 3, 1)),
        (["a", "b", "a", "b"], (7, 2, 6, 2)),
        (["a", "b", "c", "b", "a"], (11, 4, 8, 3)),
        (ALERTS_LONG, (39, 20, 36, 13)),
    ],
)
def test_edge_case_counts(spark, values, counts):
    runs = sequence_runs(_frame(spark, {1: values}), ["k"], ["ts", "seq"], "value", slices=7)
    got = (
        len(P.all_runs(runs, ["k"]).collect()),
        len(P.followed_runs(runs, ["k"]).collect()),
        len(P.skip_to_start_runs(runs, ["k"]).collect()),
        len(P.skip_to_middle_runs(runs, ["k"]).collect()),
    )
    assert got == counts


def test_empty_input_gives_no_matches(spark):
    empty = spark.createDataFrame([], SCHEMA)
    runs = sequence_runs(empty, ["k"], ["ts", "seq"], "value")
    assert P.all_runs(runs, ["k"]).count() == 0


values_strategy = st.lists(st.sampled_from(["a", "b", "c", "A", " a", "é"]), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    seqs=st.dictionaries(st.integers(1, 4), values_strategy, min_size=1, max_size=3),
    slices=st.sampled_from([1, 4, 12]),
    tie=st.sampled_from([1, 3]),
)
def test_runs_match_brute_force(spark, seqs, slices, tie):
    df = _frame(spark, seqs, tie_every=tie)
    runs = sequence_runs(df, ["k"], ["ts", "seq"], "value", slices=slices)
    got = {(r["k"], r["pos"]): (r["prev_pos"], r["run_start"], r["seq"]) for r in runs.collect()}
    for k, values in seqs.items():
        for (j, prev, rs), seq in zip(brute.positions(values), range(len(values))):
            assert got[(k, j)] == (prev, rs, seq)
    for kind in ("all", "followed", "skip_start", "skip_middle", "longest"):
        want = sorted((k, i, j) for k, values in seqs.items() for i, j in _expected(values, kind))
        if kind == "all":
            out = P.all_runs(runs, ["k"], value="value", seq="seq")
        elif kind == "followed":
            out = P.followed_runs(runs, ["k"], value="value", seq="seq")
        elif kind == "skip_start":
            out = P.skip_to_start_runs(runs, ["k"])
        elif kind == "skip_middle":
            out = P.skip_to_middle_runs(runs, ["k"], seq="seq")
        else:
            out = P.longest_runs(runs, ["k"], value="value", chunk_rows=3)
        rows = out.collect()
        assert sorted((r["k"], r["start_pos"], r["end_pos"]) for r in rows) == want, kind
        for r in rows:
            values = seqs[r["k"]]
            if "value" in out.columns:
                states = ":".join(values[r["start_pos"] - 1 : r["end_pos"]])
                assert r["value"].endswith(states)
            if "start_seq" in out.columns:
                assert (r["start_seq"], r["end_seq"]) == (r["start_pos"] - 1, r["end_pos"] - 1)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.sampled_from(["x", "y", "z", "w"]), min_size=1, max_size=60), slices=st.sampled_from([4, 9]))
def test_global_sequence_and_bounded_runs(spark, values, slices):
    df = _frame(spark, {1: values}).drop("k")
    runs = sequence_runs(df, [], ["ts", "seq"], "value", slices=slices)
    got = sorted((r["pos"], r["prev_pos"], r["run_start"]) for r in runs.collect())
    assert got == brute.positions(values)
    bounded = P.all_runs(runs, [], max_len=2)
    want = sorted((i, j) for i, j in brute.all_distinct_slices(values) if j - i + 1 <= 2)
    assert sorted((r["start_pos"], r["end_pos"]) for r in bounded.collect()) == want


def test_positions_are_dense_under_slicing(spark):
    values = [str(i % 7) for i in range(50)]
    df = _frame(spark, {1: values, 2: values[:5]}, tie_every=4)
    out = sequence_positions(df, ["k"], ["ts", "seq"], slices=7).collect()
    for k in (1, 2):
        mine = sorted((r["seq"], r["pos"]) for r in out if r["k"] == k)
        assert [p for _, p in mine] == list(range(1, len(mine) + 1))


@pytest.mark.parametrize("chunk_rows", [1, 2, 7, 100])
def test_neighbours_across_chunks(spark, chunk_rows):
    values = [random.Random(3).choice("abcdef") for _ in range(80)]
    runs = sequence_runs(_frame(spark, {1: values, 2: values[:1]}), ["k"], ["ts", "seq"], "value")
    got = {(r["k"], r["pos"]): (r["before"], r["after"]) for r in P.with_neighbours(runs, ["k"], "pos", chunk_rows).collect()}
    expected = {(1, p): (p - 1 if p > 1 else None, p + 1 if p < 80 else None) for p in range(1, 81)} | {(2, 1): (None, None)}
    assert got == expected


def test_one_long_run_beside_short_ones(spark):
    long_run = [f"v{i}" for i in range(3000)]
    runs = sequence_runs(_frame(spark, {1: long_run, 2: ["a", "b"] * 50}), ["k"], ["ts", "seq"], "value")
    got = {(r["k"], r["start_pos"]): r["value"] for r in P.longest_runs(runs, ["k"], value="value").collect()}
    assert got.pop((1, 1)) == ":".join(long_run)
    assert got == {(2, i): "a:b" if i % 2 else "b:a" for i in range(1, 100)}


@pytest.mark.parametrize("slices", [10, 25])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bursts_of_equal_timestamps_are_split(spark, slices, ansi):
    # Made-up sequence: a hot key whose events mostly share one timestamp.
    rng = random.Random(11)
    rows = []
    for i in range(400):
        ts = BASE if 50 <= i < 350 else BASE + dt.timedelta(seconds=i)
        rows.append((1, i, ts, rng.choice("abcdefg")))
    rows += [(2, i, BASE + dt.timedelta(seconds=i), rng.choice("ab")) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA)
    was = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    runs = sequence_runs(df, ["k"], ["ts", "seq"], "value", slices=slices)
    got = {(r["k"], r["seq"]): (r["pos"], r["prev_pos"], r["run_start"]) for r in runs.collect()}
    for k in (1, 2):
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: (r[2], r[1]))
        for (j, prev, rs), r in zip(brute.positions([r[3] for r in mine]), mine):
            assert got[(k, r[1])] == (j, prev, rs)
    positions = sequence_positions(df, ["k"], ["ts", "seq"], slices=slices).collect()
    spark.conf.set("spark.sql.ansi.enabled", was)
    assert sorted(r["pos"] for r in positions if r["k"] == 1) == list(range(1, 401))


def test_burst_slices_end_up_small(spark):
    from runnel.plans.sequence import SLICE, in_slices

    # Made-up hot key: 300 of its 400 events share one timestamp.
    rows = [(1, i, BASE if 50 <= i < 350 else BASE + dt.timedelta(seconds=i), "v") for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    sliced = in_slices(df, ["k"], ["ts", "seq"], 20, False)
    sizes = [r["count"] for r in sliced.groupBy(SLICE).count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 60
