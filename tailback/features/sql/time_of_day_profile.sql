-- uses: settled_windows
SELECT
    point, day_type, hour_of_day, count(*) AS windows,
    median(avg_speed_10min) AS median_speed, avg(avg_speed_10min) AS mean_speed,
    avg(avg_congestion_10min) AS mean_congestion, avg(avg_delay_10min) AS mean_delay,
    avg((avg_congestion_10min < 0.75)::INTEGER) AS congested_share
FROM settled_windows
WHERE road_closure_flag <> 1
GROUP BY ALL
