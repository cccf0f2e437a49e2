"""Tests for the physical plan properties that determine query performance at scale."""

import re
from pathlib import Path

import pytest

from tailback.plans.catalog import get_all_queries
from tailback.roads import graph
from tests.samples import write_data_dir, make_message, make_kafka_record


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(query: str) -> str:
        get_all_queries()[query](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_shuffle_keys(df) -> list[list[str]]:
    """Run a query and return the keys and partition count of each hash shuffle in its final plan."""
    df.collect()
    plan = (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
    shuffles = re.findall(
        r"- Exchange hashpartitioning\((.*)\),", re.sub(r"#\d+L?", "", plan)
    )
    return [shuffle.split(", ") for shuffle in shuffles]


def get_shuffle_row_counts(df) -> list[int]:
    """Run a query (no joins or unions) and return the rows written per shuffle, in execution order."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    counts = []
    while (
        is_stage := node.nodeName().endswith("QueryStage")
    ) or node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            counts.insert(0, node.metrics().apply("shuffleRecordsWritten").value())
        node = node.plan() if is_stage else node.children().head()
    return counts


@pytest.mark.parametrize(
    "query", ["clean_readings", "clean_messages", "window_features", "current_roads"]
)
def test_validation_rules_do_not_repeat_json_parsing(plan_of, query):
    from_json_lines = [
        line for line in plan_of(query).splitlines() if "from_json(" in line
    ]
    primary_parse, fallback_parse = from_json_lines
    assert (
        primary_parse.count("from_json(") == 1
        and "inline(array(CASE WHEN" in fallback_parse
    )


@pytest.mark.parametrize("query", ["poll_redundancy", "readings_with_road_length"])
def test_time_ordered_scan_shuffles_readings_once(spark, small_dir, query):
    result_df = get_all_queries()[query](spark, small_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    shuffles = [
        line for line in plan.splitlines() if "- Exchange hashpartitioning" in line
    ]
    assert sum("REPARTITION" in line for line in shuffles) == 1 and len(shuffles) <= 4
    assert "ReusedExchange" in plan and "ExistingRDD" not in plan


def test_time_ordered_scan_scales_partitions_with_file_size(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "flow data"
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    input_dir.mkdir()
    flow = [
        make_kafka_record(n, n, make_message(currentSpeed=float(n // 2)))
        for n in range(101)
    ]
    file_size = (
        Path(write_data_dir(input_dir, flow * 2), "traffic_events.parquet")
        .stat()
        .st_size
    )
    monkeypatch.setattr(
        "tailback.sources.tables.FILE_BYTES_PER_TASK", file_size // num_partitions + 1
    )
    result_df = get_all_queries()["poll_redundancy"](spark, str(input_dir))
    assert result_df.collect() == [("a", 101, 50, 0.5, 60, 120)]
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert re.findall(r"- Exchange hashpartitioning.* (\d+)\), REPARTITION", plan) == [
        str(num_partitions)
    ]
    assert "ReusedExchange" in plan


def test_paths_shuffle_unexploded_with_partitions_scaled_by_length(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tailback.sources.tables.ROWS_PER_CHAINED_TASK", 10, raising=False
    )
    path = [(float(n), 0.0) for n in range(10)]
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    geometry = [
        make_kafka_record(n, n, make_message("ab"[n % 2], path, currentSpeed=n))
        for n in range(num_partitions)
    ]
    result_df = get_all_queries()["road_degrees"](
        spark, write_data_dir(tmp_path, geometry=geometry)
    )
    assert [keys for keys in get_shuffle_keys(result_df) if "point" in keys] == [
        ["point", str(num_partitions)]
    ]


@pytest.mark.parametrize("geometries, is_split", [(1, False), (20, True)])
def test_point_is_split_when_geometries_cause_edge_fanout(
    spark, tmp_path, monkeypatch, geometries, is_split
):
    monkeypatch.setattr("tailback.operators.joins.BUSY_WEIGHT", 100)
    paths = [
        [(float(n % geometries), 0.0), (float(n % geometries), 1.0)] for n in range(20)
    ]
    geometry = [
        make_kafka_record(n, n, make_message("a", path, currentSpeed=n))
        for n, path in enumerate(paths)
    ]
    result_df = get_all_queries()["road_edges"](
        spark, write_data_dir(tmp_path, geometry=geometry)
    )
    assert (
        any("src_latitude" in keys for keys in get_shuffle_keys(result_df)) == is_split
    )
    assert result_df.count() == 20 * geometries


def test_compute_degrees_shuffles_each_vertex_pair_once(spark):
    edges_df = spark.range(50, numPartitions=2).selectExpr(
        "id + 0D", "0D", "id + 1D", "0D"
    )
    pair_shuffle_rows, _ = get_shuffle_row_counts(
        graph.compute_degrees(edges_df.toDF(*graph.SOURCE_COLS, *graph.TARGET_COLS))
    )
    assert pair_shuffle_rows == 50


def test_slowdowns_shuffle_once_with_partitions_scaled_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tailback.sources.tables.ROWS_PER_CHAINED_TASK", 10, raising=False
    )
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    flow = [
        make_kafka_record(n, n, make_message(currentSpeed=(50.0, 5.0)[n % 2]))
        for n in range(5 * num_partitions)
    ]
    result_df = get_all_queries()["sudden_slowdowns"](
        spark, write_data_dir(tmp_path, flow)
    )
    point_shuffles = [keys for keys in get_shuffle_keys(result_df) if "point" in keys]
    assert point_shuffles == [["point", "stretch", str(num_partitions)]]


def test_readings_with_skewed_timestamp_are_partitioned_by_offset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tailback.operators.joins.BUSY_WEIGHT", 20)
    flow = [
        make_kafka_record(n, min(n, 1), make_message(currentSpeed=5.0 if n else 50.0))
        for n in range(50)
    ]
    result_df = get_all_queries()["sudden_slowdowns"](
        spark, write_data_dir(tmp_path, flow)
    )
    assert sum("msg_offset" in keys for keys in get_shuffle_keys(result_df)) == 1
    assert result_df.count() == 49


@pytest.mark.parametrize(
    "query", ["offset_audit", "late_arrivals", "busiest_points_approx"]
)
def test_metadata_audits_prune_payload_column(plan_of, query):
    assert "msg_value" not in plan_of(query)


def test_features_are_partially_aggregated_before_single_shuffle_by_point(plan_of):
    plan = plan_of("window_features")
    assert plan.count("hashpartitioning(point") == 1
    assert "partial_avg" in plan and "msg_key" not in plan


@pytest.mark.parametrize(
    "query",
    ["road_degrees", "network_congestion_index"],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition(plan_of, query):
    plan = plan_of(query)
    for operator in (
        "EvalPython",
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
    ):
        assert operator not in plan


def test_top_n_avoids_global_sort(plan_of):
    plan = plan_of("bottleneck_report")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
