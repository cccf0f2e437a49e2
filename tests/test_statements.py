"""Tests that every query expressible in plain SQL matches its reference SQL statement."""

from tailback.ingest.cleaning import DELIVERY_KEY
from tailback.statements import load_statement
from tests.support import assert_one_row_per_key, for_query, run_sql

SAME_NAME_STATEMENTS = """
    poll_outcomes clean_readings rejected_messages message_field_audit offset_audit late_arrivals
    condition_rule_agreement road_class_conditions travel_time_reliability congestion_heatmap
    closure_periods sudden_slowdowns feed_outages poll_redundancy
    window_features training_set feature_table_backfill feature_table_compaction feature_rollup
    time_of_day_profile congestion_episodes condition_transitions worst_points_daily
    jam_clearance speed_anomalies feature_gap_fill feature_drift
    road_messages road_preview road_coordinates road_vertices road_edges road_edges_per_message
    road_degrees road_graph_analysis bottleneck_report current_roads geometry_versions
    readings_with_road_length network_congestion_index congestion_spillback snap_points
    overlapping_points direction_imbalance
""".split()

STATEMENTS = {name: name for name in SAME_NAME_STATEMENTS} | {
    "inspect_feature_table": "feature_column_profile",
    "parsed_messages": "parsed_flow_messages",
    "ingest_stream": "parsed_flow_messages",
    "dedup_stream_bounded": "distinct_flow_messages",
    "window_features_stream": "finished_window_features",
    "sliding_features_stream": "sliding_features",
    "jam_sessions_stream": "jam_sessions",
    "latest_status_stream": "latest_status",
    "topic_match_stream": "topic_comparison",
    "segment_stats_stream": "segment_statistics",
    "condition_changes_stream": "condition_changes",
    "baseline_alerts_stream": "baseline_alerts",
}


@for_query("clean_messages", "ingest_clean_stream")
def test_cleaning_keeps_one_intact_message_per_delivery_key(data_dir, result):
    valid_messages = run_sql(load_statement("valid_flow_messages"), data_dir)
    assert_one_row_per_key(result, valid_messages, DELIVERY_KEY)
