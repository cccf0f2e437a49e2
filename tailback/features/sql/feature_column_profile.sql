WITH cells AS (
    SELECT
        unnest([
            'point', 'window_start', 'window_end', 'avg_speed_10min', 'avg_delay_10min',
            'avg_congestion_10min', 'max_speed_10min', 'min_speed_10min', 'traffic_events_10min',
            'road_closure_flag'
        ]) AS column_name,
        unnest(range(1, 11))::INTEGER AS column_position,
        unnest([
            'string', 'timestamp', 'timestamp', 'double', 'double', 'double', 'double', 'double',
            'bigint', 'int'
        ]) AS data_type,
        unnest([
            length(point), epoch(window_start), epoch(window_end), avg_speed_10min, avg_delay_10min,
            avg_congestion_10min, max_speed_10min, min_speed_10min, traffic_events_10min,
            road_closure_flag
        ]) AS value
    FROM feature_history
)
SELECT
    column_name, column_position, data_type, count(*) AS total_rows,
    count(*) FILTER (value IS NULL) AS null_rows, count(*) FILTER (isnan(value)) AS nan_rows,
    min(value) FILTER (data_type <> 'string' AND NOT isnan(value)) AS min_value,
    max(value) FILTER (data_type <> 'string' AND NOT isnan(value)) AS max_value
FROM cells
GROUP BY ALL
