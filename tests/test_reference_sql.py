"""Each job with reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import duck, multiset_diff, rows_of, spark_rows
from runnel.plans import feed_reports as feedr
from runnel.plans import compacted_topic, offset_table, run_history, topic_jobs, topic_reports

CASES = {
    "run_start_positions": (feedr.run_start_positions, feedr.RUN_START_POSITIONS_SQL),
    "repeat_predicate": (feedr.repeat_predicate, feedr.REPEAT_PREDICATE_SQL),
    "distinct_runs": (feedr.distinct_runs, feedr.DISTINCT_RUNS_SQL),
    "followed_runs": (feedr.followed_runs, feedr.FOLLOWED_RUNS_SQL),
    "skip_to_start": (feedr.skip_to_start, feedr.SKIP_TO_START_SQL),
    "skip_to_middle": (feedr.skip_to_middle, feedr.SKIP_TO_MIDDLE_SQL),
    "bounded_distinct_runs": (feedr.bounded_distinct_runs, feedr.BOUNDED_DISTINCT_RUNS_SQL),
    "longest_runs": (feedr.longest_runs, feedr.LONGEST_RUNS_SQL),
    "group_until_duplicate_drop_through": (
        feedr.group_until_duplicate_drop_through,
        feedr.GROUP_UNTIL_DUPLICATE_DROP_THROUGH_SQL,
    ),
    "run_match_counts": (feedr.run_match_counts, feedr.RUN_MATCH_COUNTS_SQL),
    "match_select": (feedr.match_select, feedr.MATCH_SELECT_SQL),
    "match_flat_select": (feedr.match_flat_select, feedr.MATCH_FLAT_SELECT_SQL),
    "length_tiebreak": (feedr.length_tiebreak, feedr.LENGTH_TIEBREAK_SQL),
    "ordered_concat": (feedr.ordered_concat, feedr.ORDERED_CONCAT_SQL),
    "device_window_concat": (feedr.device_window_concat, feedr.DEVICE_WINDOW_CONCAT_SQL),
    "concat_rollup": (feedr.concat_rollup, feedr.CONCAT_ROLLUP_SQL),
    "ingestion_time_window_concat": (feedr.ingestion_time_window_concat, feedr.INGESTION_TIME_WINDOW_CONCAT_SQL),
    "status_feed_ingest": (feedr.status_feed_ingest, feedr.STATUS_FEED_INGEST_SQL),
    "feed_late_rows_per_batch": (feedr.feed_late_rows_per_batch, feedr.FEED_LATE_ROWS_PER_BATCH_SQL),
    "run_length_histogram": (feedr.run_length_histogram, feedr.RUN_LENGTH_HISTOGRAM_SQL),
    "run_frequencies": (feedr.run_frequencies, feedr.RUN_FREQUENCIES_SQL),
    "status_periods": (feedr.status_periods, feedr.STATUS_PERIODS_SQL),
    "late_records_per_window": (feedr.late_records_per_window, feedr.LATE_RECORDS_PER_WINDOW_SQL),
    "watermark_close": (feedr.watermark_close, feedr.WATERMARK_CLOSE_SQL),
    "watermark_dropped_rows": (feedr.watermark_dropped_rows, feedr.WATERMARK_DROPPED_ROWS_SQL),
    "window_concat_stream": (feedr.window_concat_stream, feedr.WINDOW_CONCAT_STREAM_SQL),
    "archive_dedup": (topic_reports.archive_dedup, topic_reports.ARCHIVE_DEDUP_SQL),
    "literal_source": (topic_reports.literal_source, topic_reports.LITERAL_SOURCE_SQL),
    "partition_offset_summary": (topic_reports.partition_offset_summary, topic_reports.PARTITION_OFFSET_SUMMARY_SQL),
    "offset_gaps": (topic_reports.offset_gaps, topic_reports.OFFSET_GAPS_SQL),
    "late_records": (topic_reports.late_records, topic_reports.LATE_RECORDS_SQL),
    "key_distribution": (topic_reports.key_distribution, topic_reports.KEY_DISTRIBUTION_SQL),
    "producer_retries": (topic_reports.producer_retries, topic_reports.PRODUCER_RETRIES_SQL),
    "tumbling_window_counts": (topic_reports.tumbling_window_counts, topic_reports.TUMBLING_WINDOW_COUNTS_SQL),
    "start_earliest": (topic_reports.start_earliest, topic_reports.START_EARLIEST_SQL),
    "start_latest": (topic_reports.start_latest, topic_reports.START_LATEST_SQL),
    "start_committed": (topic_reports.start_committed, topic_reports.START_COMMITTED_SQL),
    "consumer_lag": (topic_reports.consumer_lag, topic_reports.CONSUMER_LAG_SQL),
    "offset_resets": (topic_reports.offset_resets, topic_reports.OFFSET_RESETS_SQL),
    "run_read_ranges": (topic_reports.run_read_ranges, topic_reports.RUN_READ_RANGES_SQL),
    "run_coverage": (topic_reports.run_coverage, topic_reports.RUN_COVERAGE_SQL),
    "global_positions": (topic_jobs.global_positions, topic_jobs.GLOBAL_POSITIONS_SQL),
    "committed_offsets_upsert": (offset_table.committed_offsets_upsert, offset_table.COMMITTED_OFFSETS_UPSERT_SQL),
    "topic_compaction": (compacted_topic.topic_compaction, compacted_topic.TOPIC_COMPACTION_SQL),
    "processing_delay": (run_history.processing_delay, run_history.PROCESSING_DELAY_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, dataset, name):
    tables = os.path.join(data_root, dataset)
    fn, sql = CASES[name]
    cols, got = spark_rows(fn(spark, tables))
    want = rows_of(duck(tables).execute(sql).fetchdf(), cols)
    only_spark, only_sql = multiset_diff(got, want)
    assert not only_spark and not only_sql, (name, only_spark[:3], only_sql[:3])
