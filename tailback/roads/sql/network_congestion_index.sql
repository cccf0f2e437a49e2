-- uses: window_features, current_roads
SELECT
    window_start, count(length_m) AS roads, count(*) - count(length_m) AS unmapped_points,
    coalesce(sum(length_m), 0) AS observed_m,
    coalesce(
        sum(length_m) FILTER (road_closure_flag <> 1 AND round(avg_congestion_10min, 6) < 0.75), 0
    ) AS congested_m,
    coalesce(sum(length_m) FILTER (road_closure_flag = 1), 0) AS closed_m,
    sum(avg_congestion_10min * length_m) / nullif(observed_m, 0) AS congestion_index
FROM window_features LEFT JOIN current_roads USING (point)
GROUP BY window_start
