-- uses: clean_readings
SELECT
    point, count(*) AS readings, avg(currentTravelTime) AS mean_seconds,
    quantile_cont(currentTravelTime, 0.5) AS median_seconds,
    quantile_cont(currentTravelTime, 0.95) AS p95_seconds,
    (p95_seconds - mean_seconds) / mean_seconds AS buffer_index,
    p95_seconds / avg(freeFlowTravelTime) AS planning_time_index
FROM clean_readings
WHERE currentTravelTime > 0 AND NOT roadClosure
GROUP BY point
