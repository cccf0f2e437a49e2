-- uses: settled_windows
SELECT
    grain, point, date_trunc(grain, window_start) AS period_start, count(*) AS windows,
    count(*) FILTER (road_closure_flag = 1) AS closed_windows,
    sum(traffic_events_10min)::BIGINT AS traffic_events,
    sum(avg_speed_10min * traffic_events_10min) / nullif(traffic_events, 0) AS mean_speed,
    sum(avg_delay_10min * traffic_events_10min) / nullif(traffic_events, 0) AS mean_delay,
    sum(avg_congestion_10min * traffic_events_10min) / nullif(traffic_events, 0) AS mean_congestion,
    max(max_speed_10min) AS max_speed, min(min_speed_10min) AS min_speed
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM settled_windows)
GROUP BY 1, 2, 3
