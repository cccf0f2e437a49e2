-- uses: settled_windows
WITH marked AS (
    SELECT *, avg_congestion_10min < 0.75 OR road_closure_flag = 1 AS congested FROM settled_windows
), linked AS (
    SELECT *, lag(congested) OVER in_order
              AND lag(window_start) OVER in_order + INTERVAL 10 MINUTE = window_start AS continues
    FROM marked
    WINDOW in_order AS (PARTITION BY point ORDER BY window_start)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT true)
                  OVER (PARTITION BY point ORDER BY window_start) AS episode
    FROM linked
)
SELECT
    point, min(window_start) AS episode_start,
    max(window_start) + INTERVAL 10 MINUTE AS episode_end, count(*) AS windows,
    min(avg_congestion_10min) AS lowest_congestion, max(avg_delay_10min) AS peak_delay,
    bool_or(road_closure_flag = 1) AS had_closure
FROM numbered
WHERE congested
GROUP BY point, episode
