-- uses: clean_readings
SELECT
    point,
    time_bucket(INTERVAL 10 MINUTE, msg_time) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    avg(currentSpeed) AS avg_speed_10min,
    avg(delay_seconds) AS avg_delay_10min,
    avg(congestion_ratio) AS avg_congestion_10min,
    max(currentSpeed) AS max_speed_10min,
    min(currentSpeed) AS min_speed_10min,
    count(*) AS traffic_events_10min,
    max(roadClosure::INTEGER) AS road_closure_flag
FROM clean_readings
GROUP BY 1, 2
