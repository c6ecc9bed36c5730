"""Messages that past runs wrote, and merging exports into a compacted topic."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pytest

from compare import spark_rows
from runnel.plans import compacted_topic, run_history, topic_reports
from runnel.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_rebuilt_topics_hold_what_every_run_wrote(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    runs = {r.run_id: r.output_topic for r in read_table(spark, tables, "job_runs").where("job_name = 'capitalize'").collect()}
    texts = {}
    for r in read_table(spark, tables, "topic_log").select("topic", "partition", "offset", "value").collect():
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace").upper()
        texts.setdefault((r.topic, r.partition), {})[r.offset] = text
    want = Counter()
    for r in topic_reports.run_read_ranges(spark, tables).where("n_records > 0").collect():
        if r.run_id in runs:
            read = {o: t for o, t in texts[r.topic, r.partition].items() if r.from_offset <= o < r.to_offset}
            assert len(read) == r.n_records
            want.update((r.run_id, runs[r.run_id], r.topic, r.partition, o, None, t) for o, t in read.items())
    for s in read_table(spark, tables, "seed_messages").where("job_name = 'capitalize'").collect():
        want.update((run, topic, None, None, None, s.pos, s.value and s.value.upper()) for run, topic in runs.items())
    assert Counter(spark_rows(run_history.capitalize_output_rebuild(spark, tables))[1]) == want


def test_exports_merge_in_any_order(spark, scratch):
    # Made-up exports: key a is deleted and b replaced later, c comes back, d has an empty value.
    exports = [
        [("t", 0, b"a", 1, b"1"), ("t", 0, b"b", 2, b"1"), ("t", 0, b"c", 3, None), ("t", 1, b"a", 1, b"other"), ("t", 0, None, 9, b"x")],
        [("t", 0, b"a", 4, None), ("t", 0, b"b", 5, b"2")],
        [("t", 0, b"c", 6, b"3"), ("t", 0, b"d", 7, b""), ("t", 0, b"", 8, b"empty key")],
    ]
    schema = "topic string, partition int, key binary, offset long, value binary"
    want = {(0, b"b", 5, b"2"), (0, b"c", 6, b"3"), (0, b"d", 7, b""), (0, b"", 8, b"empty key"), (1, b"a", 1, b"other")}
    for i, order in enumerate(itertools.permutations([0, 1, 2])):
        for n in [*order, order[0]]:
            export = spark.createDataFrame(exports[n], schema).selectExpr("*", "timestamp_seconds(offset) AS timestamp")
            compacted_topic.merge_export(spark, f"{scratch}/{i}", export)
        rows = compacted_topic.current_values(spark, f"{scratch}/{i}").collect()
        assert {(r.partition, bytes(r.key), r.offset, bytes(r.value)) for r in rows} == want and len(rows) == len(want)


def test_wide_ranges_are_ordered_in_more_tasks(spark):
    ranges = spark.createDataFrame([(0, 30_000_000), (9, 5), (None, 4)], "from_offset long, to_offset long")
    assert run_history.tasks_for(ranges) == 60
    assert run_history.tasks_for(ranges.limit(0)) == 8
