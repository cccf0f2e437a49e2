"""Tests for feature table validation, backfill and compaction."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tailback.features import table
from tailback.plans import batch_jobs
from tailback.schemas import FEATURES
from tailback.settings import Settings
from tailback.sources.partitioned import PartitionedTable
from tests.samples import (
    write_stream_file,
    make_dataframe,
    make_message,
    make_kafka_record,
    window,
)
from tests.support import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60
STORED_ROWS = [
    window("a"),
    window("a"),
    window("b"),
    window("c", MINUTES_PER_DAY),
    window(window_start=None),
]
RECOMPUTED_ROWS = [window("a", speed=10.0), window("d", speed=20.0)]
EXPECTED_MERGED_ROWS = [("a", 10.0), ("a", 30.0), ("b", 30.0), ("c", 30.0), ("d", 20.0)]


@pytest.fixture
def stored(spark, tmp_path):
    PartitionedTable.by_date(str(tmp_path / "table")).write(
        make_dataframe(spark, STORED_ROWS, FEATURES)
    )
    return tmp_path / "table"


def test_inspect_reports_all_schema_mismatches(spark, tmp_path):
    invalid_df = (
        make_dataframe(spark, STORED_ROWS, FEATURES)
        .drop("window_end")
        .withColumn("point", F.lit(1))
    )
    invalid_df.write.parquet(f"{tmp_path}/table")
    with pytest.raises(
        table.FeatureTableError, match="point .* is int; window_end .* is absent"
    ):
        table.inspect(spark, f"{tmp_path}/table")


def test_inspect_prints_schema_and_twenty_untruncated_rows(spark, tmp_path, capsys):
    long_name = "a road with a name of far more than twenty letters"
    write_stream_file(tmp_path, [window(long_name)] * 25, FEATURES)
    table.inspect(spark, str(tmp_path))
    stdout = capsys.readouterr().out
    assert "road_closure_flag: integer" in stdout and stdout.count(long_name) == 20


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(spark, stored):
    unaffected_files = set(stored.glob("window_date=2025-04-15/*"))
    recomputed_df = make_dataframe(spark, RECOMPUTED_ROWS, FEATURES)

    actions = collect_sorted_rows(
        table.backfill(str(stored), recomputed_df), "point", "merge_action"
    )
    rerun_rows = collect_sorted_rows(
        table.backfill(str(stored), recomputed_df), "point", "avg_speed_10min"
    )

    assert [action for _, action in actions] == [
        "kept",
        "replaced",
        "kept",
        "kept",
        "inserted",
    ]
    assert rerun_rows == EXPECTED_MERGED_ROWS
    assert (
        unaffected_files
        and set(stored.glob("window_date=2025-04-15/*")) == unaffected_files
    )
    assert not list(stored.glob("_staged/*"))


def test_backfill_recovers_from_interrupted_partition_overwrite(spark, stored):
    def fail_mid_overwrite(_):
        for file in stored.glob("window_date=2025-04-14/*.parquet"):
            file.write_bytes(b"")
        raise InterruptedError

    recomputed_df = make_dataframe(spark, RECOMPUTED_ROWS, FEATURES)
    with patch.object(PartitionedTable, "_overwrite", side_effect=fail_mid_overwrite):
        with pytest.raises(InterruptedError):
            table.backfill(str(stored), recomputed_df)

    assert (
        collect_sorted_rows(
            table.backfill(str(stored), recomputed_df), "point", "avg_speed_10min"
        )
        == EXPECTED_MERGED_ROWS
    )


def test_backfill_rejects_unpartitioned_table_without_modifying_it(spark, tmp_path):
    write_stream_file(tmp_path, STORED_ROWS, FEATURES)
    files_before = set(tmp_path.iterdir())
    with pytest.raises(ValueError, match="not a table partitioned by window_date"):
        table.backfill(str(tmp_path), make_dataframe(spark, RECOMPUTED_ROWS, FEATURES))
    assert set(tmp_path.iterdir()) == files_before


def test_compaction_writes_one_file_per_partition_and_is_idempotent(spark, tmp_path):
    source, target, second_target = (
        str(tmp_path / name) for name in ("source", "target", "twice")
    )
    for row in STORED_ROWS:
        write_stream_file(tmp_path / "source", [row], FEATURES)

    table.compact(spark, source, target)
    counts = collect_sorted_rows(
        table.compact(spark, source, target), "rows_before", "rows_after"
    )

    assert counts == [(1, 1), (1, 1), (3, 2)]
    assert len(list(tmp_path.glob("target/*/*.parquet"))) == 3
    assert (
        table.compact(spark, target, second_target)
        .filter("rows_before != rows_after")
        .isEmpty()
    )


def test_compaction_of_smaller_source_overwrites_entire_table(spark, tmp_path):
    target = str(tmp_path / "target")
    for name, rows in (("long", STORED_ROWS), ("short", STORED_ROWS[2:3])):
        write_stream_file(tmp_path / name, rows, FEATURES)
        report_df = table.compact(spark, str(tmp_path / name), target)
    assert collect_sorted_rows(report_df, "rows_after") == [(1,)]
    assert collect_sorted_rows(spark.read.parquet(target), "point") == [("b",)]


def test_compaction_preserves_backfilled_rows(spark, tmp_path):
    settings = Settings(str(tmp_path))
    write_stream_file(tmp_path / "features", STORED_ROWS, FEATURES)
    messages = [
        make_message("a", currentSpeed=10.0),
        make_message("d", currentSpeed=20.0),
    ]
    write_stream_file(
        tmp_path / "flow_topic",
        [make_kafka_record(n, 1, msg) for n, msg in enumerate(messages)],
    )
    for job in (batch_jobs.compact, batch_jobs.backfill, batch_jobs.compact):
        job(spark, settings)
    assert (
        collect_sorted_rows(
            spark.read.parquet(settings.archive), "point", "avg_speed_10min"
        )
        == EXPECTED_MERGED_ROWS
    )


def test_compaction_rejects_target_inside_source(spark, tmp_path):
    with pytest.raises(ValueError, match="must lie apart"):
        table.compact(spark, str(tmp_path), f"file:{tmp_path}/compacted")
