-- uses: settled_windows, current_roads
WITH roads AS (
    SELECT point, [src_latitude, src_longitude] AS src, [dst_latitude, dst_longitude] AS dst
    FROM current_roads SEMI JOIN settled_windows USING (point)
), pairs AS (
    SELECT u.point AS upstream_point, d.point AS downstream_point
    FROM roads u JOIN roads d ON u.dst = d.src AND u.src <> d.dst AND u.point <> d.point
), exposed AS (
    SELECT pairs.*, later.avg_congestion_10min < 0.75 AS spilled
    FROM pairs
    JOIN settled_windows d ON d.point = downstream_point AND d.avg_congestion_10min < 0.75
    JOIN settled_windows u ON u.point = upstream_point AND u.window_start = d.window_start
    JOIN settled_windows later
        ON later.point = u.point AND later.window_start = u.window_start + INTERVAL 10 MINUTE
    WHERE u.avg_congestion_10min >= 0.75
)
SELECT
    upstream_point, downstream_point, count(spilled) AS exposures,
    count(*) FILTER (spilled) AS spillbacks, avg(spilled::INTEGER) AS spillback_rate
FROM pairs LEFT JOIN exposed USING (upstream_point, downstream_point)
GROUP BY ALL
