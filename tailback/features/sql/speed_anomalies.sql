-- uses: settled_windows
SELECT
    point, window_start, avg_speed_10min,
    median(avg_speed_10min) OVER slot AS usual_speed,
    greatest(mad(avg_speed_10min) OVER slot, 1) AS speed_spread,
    (usual_speed - avg_speed_10min) / speed_spread AS score
FROM settled_windows
WINDOW slot AS (PARTITION BY point, day_type, hour_of_day)
QUALIFY count(*) OVER slot >= 10 AND round(score, 6) > 4
