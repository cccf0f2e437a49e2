"""Tests for streaming query behavior across stops, restarts, late data and batch replays."""

from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tailback.models import delay
from tailback.schemas import FEATURES
from tailback.session import default_settings
from tailback.sources.batches import UpsertedTable
from tailback.sources.topics import FolderTopic
from tailback.statements import load_statement
from tailback.streaming import alerts, ingest, scoring, tables, windows
from tailback.streaming.sinks import AVAILABLE_NOW, CONSOLE, Sink, await_all
from tests.samples import (
    at,
    write_stream_file,
    make_dataframe,
    make_message,
    make_kafka_record,
    window,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql

FAST = make_message(currentSpeed=40.0)
SLOW = make_message(currentSpeed=10.0)


class StreamHarness:
    """Runs a streaming query repeatedly, appending records to its source topic between runs."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.source = base_dir / "topic"
        self.topic = FolderTopic(str(self.source))
        self.sink = Sink.once_under(str(base_dir))

    def run(self, start_query, *records, **options):
        if records:
            write_stream_file(self.source, records)
        query = start_query(self.spark, self.topic, self.sink, **options)
        query.awaitTermination()
        return query

    def run_and_fail_before_the_commit(self, start_query, *records):
        """Fail after writing the batch but before Spark commits it, so the next run replays it."""
        original_for_each_batch = Sink.for_each_batch

        def failing_for_each_batch(sink, stream_df, write_batch):
            def write_and_fail(batch_df, batch_name):
                write_batch(batch_df, batch_name)
                raise InterruptedError

            return original_for_each_batch(sink, stream_df, write_and_fail)

        with patch.object(Sink, "for_each_batch", failing_for_each_batch):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                self.run(start_query, *records)

    def written(self, *columns):
        return collect_sorted_rows(self.spark.read.parquet(self.sink.path), *columns)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_windows_include_late_readings_within_watermark_and_emit_once(feed):
    invalid_record = make_kafka_record(2, 99, make_message(confidence=2.0))
    feed.run(
        windows.start_features,
        make_kafka_record(0, 1, FAST),
        make_kafka_record(1, 25, FAST),
        invalid_record,
    )
    assert feed.written("window_start", "traffic_events_10min") == [(at(0), 1)]

    too_late = make_kafka_record(3, 2, FAST)
    late = make_kafka_record(4, 14, FAST)
    feed.run(
        windows.start_features,
        too_late,
        late,
        make_kafka_record(5, 29, FAST),
        make_kafka_record(6, 40, FAST),
    )
    feed.run(windows.start_features)
    actual = feed.written("window_start", "traffic_events_10min")
    assert actual == [(at(0), 1), (at(10), 1), (at(20), 2)]


def test_open_jam_session_is_restored_after_restart(feed):
    feed.run(
        windows.start_jam_sessions,
        make_kafka_record(0, 0, SLOW),
        make_kafka_record(1, 50, FAST),
    )
    feed.run(
        windows.start_jam_sessions,
        make_kafka_record(2, 10, SLOW),
        make_kafka_record(3, 30, SLOW),
    )
    assert feed.written("first_at", "last_at", "readings") == [(at(0), at(10), 2)]


def test_cleaning_skips_backlog_and_deduplicates_across_restarts(feed):
    feed.run(ingest.start_cleaning, make_kafka_record(5, 0, FAST))
    feed.run(
        ingest.start_cleaning,
        make_kafka_record(6, -60, FAST),
        make_kafka_record(0, 1, FAST, partition=1),
    )
    feed.run(
        ingest.start_cleaning,
        make_kafka_record(5, 0, FAST),
        make_kafka_record(6, -60, FAST),
        make_kafka_record(7, 2, FAST),
    )
    actual = feed.written("msg_offset", "processed_at")
    assert [offset for offset, processed_at in actual if processed_at] == [0, 6, 7]


def test_most_duplicates_are_dropped_before_stateful_deduplication(feed):
    duplicates = [make_kafka_record(0, 0, FAST, key=None)] * 5000
    query = feed.run(ingest.start_cleaning, *duplicates, from_earliest=True)
    assert feed.written("message_key", "msg_offset") == [(None, 0)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 50
    )


def test_bounded_deduplication_evicts_expired_state(spark, feed):
    row_tracking_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    with default_settings(spark, row_tracking_conf):
        feed.run(
            ingest.start_deduplicating,
            make_kafka_record(0, 0, FAST),
            make_kafka_record(1, 30, None),
        )
        query = feed.run(
            ingest.start_deduplicating,
            make_kafka_record(2, 30, None),
            make_kafka_record(3, 31, FAST),
        )
    assert feed.written("msg_time") == [(at(0),), (at(30),), (at(31),)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_late_reading_does_not_overwrite_newer_status(feed):
    feed.run(
        tables.start_status_table,
        make_kafka_record(0, 10, FAST),
        make_kafka_record(1, 0, make_message("b")),
    )
    newer_message = make_message("b", currentSpeed=5.0)
    feed.run(
        tables.start_status_table,
        make_kafka_record(2, 9, SLOW),
        make_kafka_record(3, 0, newer_message),
    )
    status_df = tables.status_table(feed.sink.path).read(feed.spark)
    assert collect_sorted_rows(status_df, "point", "currentSpeed") == [
        ("a", 40.0),
        ("b", 5.0),
    ]


def test_upserts_merge_late_readings_and_are_idempotent_on_replay(feed):
    feed.run(
        tables.start_feature_upserts,
        make_kafka_record(0, 0, FAST),
        make_kafka_record(1, 500, FAST),
    )
    unaffected_partition = Path(feed.sink.path, "window_hour=2025-04-14_08")
    files_before = set(unaffected_partition.iterdir())
    late_records = make_kafka_record(2, 1, SLOW), make_kafka_record(3, 2, SLOW)
    feed.run_and_fail_before_the_commit(tables.start_feature_upserts, *late_records)
    feed.run(tables.start_feature_upserts)
    actual = feed.written("window_start", "traffic_events_10min", "avg_speed_10min")
    assert actual == [(at(0), 3, 20.0), (at(500), 1, 40.0)]
    assert set(unaffected_partition.iterdir()) == files_before


def test_segment_statistics_accumulate_across_runs(feed):
    path = [(1.0, 1.0), (1.0, 1.0), (2.0, 2.0)]
    fast, slow = (make_message(path=path, currentSpeed=speed) for speed in (40.0, 10.0))
    feed.run(tables.start_segment_table, make_kafka_record(0, 9, fast))
    feed.run_and_fail_before_the_commit(
        tables.start_segment_table, *[make_kafka_record(1, 3, slow)] * 2
    )
    feed.run(tables.start_segment_table)
    segments_df = tables.segment_table(feed.sink.path).read(feed.spark)
    actual = collect_sorted_rows(
        segments_df,
        "observations",
        "mean_ratio",
        "min_ratio",
        "first_seen",
        "last_seen",
    )
    assert actual == [(3, 0.5, 0.25, at(3), at(9))]


def test_small_upsert_does_not_rewrite_existing_files(feed):
    def make_road_records(offsets: range) -> list[dict]:
        return [
            make_kafka_record(n, n, make_message(path=[(n, 0.0), (n, 1.0)]))
            for n in offsets
        ]

    def list_files() -> set[Path]:
        return set(Path(feed.sink.path).rglob("*.parquet"))

    feed.run(tables.start_segment_table, *make_road_records(range(500)))
    files_before = list_files()
    feed.run(tables.start_segment_table, *make_road_records(range(495, 505)))
    assert (
        files_before < list_files()
        and sum(pq.read_metadata(f).num_rows for f in list_files() - files_before) == 10
    )
    assert tables.segment_table(feed.sink.path).read(feed.spark).count() == 505


def test_deltas_are_compacted_without_double_counting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tailback.sources.batches.FOLD", 2)
    schema = spark.range(0).schema
    table = UpsertedTable(
        str(tmp_path), schema, lambda df: df.selectExpr("sum(id) AS id")
    )
    for n in (0, 1, 1, 2, 3, 4, 5):
        table.upsert(spark.range(10**n, 10**n + 1), f"batch-{n}")
    assert (
        collect_sorted_rows(table.read(spark)) == [(111_111,)]
        and len(table.read(spark).inputFiles()) == 2
    )


def test_last_condition_is_restored_after_restart_without_data_loss(feed):
    feed.run(alerts.start_condition_changes, make_kafka_record(0, 5, FAST))
    late = make_kafka_record(1, 4, SLOW)
    unchanged = make_kafka_record(2, 6, FAST)
    changed = make_kafka_record(3, 7, SLOW)
    feed.run_and_fail_before_the_commit(
        alerts.start_condition_changes, late, unchanged, changed
    )
    with patch.object(UpsertedTable, "upsert", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            feed.run(alerts.start_condition_changes)
    feed.run(alerts.start_condition_changes, changed, make_kafka_record(4, 8, SLOW))
    actual = feed.written("msg_offset", "previous_condition", "traffic_condition")
    assert actual == [(0, None, "FREE_FLOW"), (3, "FREE_FLOW", "STAND STILL")]
    assert collect_sorted_rows(
        feed.spark.read.parquet(f"{feed.sink.path}-late"), "msg_offset"
    ) == [(1,)]


def test_partition_count_scales_with_backlog_size(spark, feed, monkeypatch):
    monkeypatch.setattr("tailback.sources.tables.FILE_BYTES_PER_TASK", 100)
    backlog = [make_kafka_record(n, n, SLOW if n // 20 else FAST) for n in range(40)]
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "repartition", autospec=True, side_effect=df_class.repartition
    ) as mock_repartition:
        feed.run(alerts.start_condition_changes, *backlog, *backlog)
    assert feed.written("msg_offset") == [(0,), (20,)]
    buffered_files = Path(feed.sink.checkpoint).glob("held/batch=000000001-*/*.parquet")
    min_partitions = sum(file.stat().st_size for file in buffered_files) / 100
    change_partitions, state_partitions = (
        call.args[1] for call in mock_repartition.call_args_list
    )
    assert (
        change_partitions == state_partitions and state_partitions >= min_partitions > 8
    )


def test_running_stream_waits_for_late_readings(spark, feed):
    write_stream_file(
        feed.source, [make_kafka_record(0, 0, FAST), make_kafka_record(1, 15, FAST)]
    )
    sink = Sink(feed.sink.path, feed.sink.checkpoint)
    query = alerts.start_condition_changes(spark, feed.topic, sink)
    try:
        query.processAllAvailable()
        assert feed.written("msg_offset") == [(0,)]
        write_stream_file(
            feed.source, [make_kafka_record(2, 8, SLOW), make_kafka_record(3, 30, SLOW)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    feed.run(alerts.start_condition_changes)
    assert feed.written("msg_time") == [(at(0),), (at(8),), (at(15),), (at(30),)]


def test_alerts_from_multiple_micro_batches_match_batch_query(spark, feed, small_dir):
    records = pq.read_table(f"{small_dir}/traffic_events.parquet").to_pylist()
    for batch_index in range(16):
        write_stream_file(feed.source, records[batch_index::16])
    feed.topic = FolderTopic(str(feed.source), options={"maxFilesPerTrigger": "1"})
    assert len(feed.run(alerts.start_condition_changes).recentProgress) == 16
    actual = spark.read.parquet(feed.sink.path).drop("batch").toArrow()
    assert_same_table(actual, run_sql(load_statement("condition_changes"), small_dir))


def test_sliding_windows_are_restored_after_restart(feed):
    feed.run(windows.start_sliding_features, make_kafka_record(0, 5, FAST))
    feed.run(
        windows.start_sliding_features,
        make_kafka_record(1, 15, SLOW),
        make_kafka_record(2, 200, FAST),
    )
    feed.run(windows.start_sliding_features)
    expected = [(at(-20), 40.0), (at(-10), 25.0), (at(0), 25.0), (at(10), 10.0)]
    assert feed.written("window_start", "mean_speed") == expected


def test_topic_comparison_is_idempotent_on_replay(feed):
    def start_query(spark, topic, sink):
        return tables.start_topic_comparison(
            spark, topic, FolderTopic(str(graph_source)), sink
        )

    graph_source = feed.source.with_name("other")
    write_stream_file(graph_source, [make_kafka_record(0, 1, SLOW)])
    feed.run(start_query, make_kafka_record(0, 15, FAST))
    feed.run_and_fail_before_the_commit(start_query, make_kafka_record(1, 2, FAST))
    feed.run(start_query)
    actual = feed.written("window_start", "flow_messages", "graph_messages", "seen_in")
    assert actual == [(at(0), 1, 1, "both"), (at(10), 1, 0, "flow")]


def test_baseline_alerts_are_written_once_for_high_and_low_volume_points(spark, feed):
    event_counts = {"a": 1000, "b": 1, "c": 1}
    feature_rows = [
        window(p, 10 * n, traffic_events_10min=event_counts[p])
        for p in event_counts
        for n in range(6)
    ]

    def start_query(spark, topic, sink):
        return alerts.start_baseline_alerts(
            spark, topic, make_dataframe(spark, feature_rows, FEATURES), sink
        )

    feed.run(start_query, make_kafka_record(0, 1, SLOW), make_kafka_record(1, 2, FAST))
    feed.run(
        start_query,
        make_kafka_record(2, 3, SLOW),
        make_kafka_record(3, 3, make_message("b", currentSpeed=1.0)),
    )
    feed.run(start_query)
    assert feed.written("msg_offset") == [(0,), (2,), (3,)]


def test_live_scoring_restores_open_windows_after_restart(spark, feed, tmp_path):
    write_stream_file(
        tmp_path / "history", [window(speed=10.0), window(speed=40.0)], FEATURES
    )
    delay.train(
        spark, f"{tmp_path}/history", f"{tmp_path}/model", delay.BoostingParams(trees=1)
    )

    def start_query(spark, topic, sink):
        return scoring.start_live_scoring(spark, topic, f"{tmp_path}/model", sink)

    feed.run(start_query, make_kafka_record(0, 1, SLOW))
    feed.run(start_query, make_kafka_record(1, 2, SLOW), make_kafka_record(2, 60, FAST))
    feed.run(start_query)
    assert feed.written("traffic_events_10min", delay.PREDICTION_COL) == [(2, 180.0)]


def test_state_partition_count_matches_sink_config(spark, feed):
    feed.sink = Sink(
        feed.sink.path, feed.sink.checkpoint, AVAILABLE_NOW, state_partitions=3
    )
    query = feed.run(windows.start_features, make_kafka_record(0, 0, FAST))
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_console_sink_does_not_truncate_values(feed):
    feed.sink = Sink(CONSOLE, feed.sink.checkpoint, AVAILABLE_NOW)
    with patch.object(DataStreamWriter, "option") as mock_option:
        query = feed.run(ingest.start_parsing, make_kafka_record(0, 0, FAST))
    mock_option.assert_called_once_with("truncate", False)
    assert "Console" in query.lastProgress.sink.description


@pytest.mark.parametrize(
    ("chosen", "used"), [(None, "30 seconds"), ("5 minutes", "5 minutes")]
)
def test_feature_trigger_uses_default_unless_overridden(feed, chosen, used):
    feed.sink = Sink(feed.sink.path, feed.sink.checkpoint, chosen)
    with patch.multiple(DataStreamWriter, start=Mock(), trigger=Mock()):
        feed.run(windows.start_features, make_kafka_record(0, 0, FAST))
        DataStreamWriter.trigger.assert_called_once_with(processingTime=used)


def test_await_all_stops_other_queries_when_one_fails():
    healthy_query = Mock(**{"awaitTermination.return_value": False})
    failed_query = Mock(**{"awaitTermination.side_effect": [False, InterruptedError]})
    with pytest.raises(InterruptedError):
        await_all([healthy_query, failed_query])
    healthy_query.stop.assert_called_once()
