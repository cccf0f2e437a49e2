-- uses: clean_readings, current_roads
WITH ends AS (
    SELECT point, [src_latitude, src_longitude] AS src, [dst_latitude, dst_longitude] AS dst
    FROM current_roads
)
SELECT
    least(src, dst)[1] AS src_latitude, least(src, dst)[2] AS src_longitude,
    greatest(src, dst)[1] AS dst_latitude, greatest(src, dst)[2] AS dst_longitude,
    (epoch_us(msg_time) // 3600000000 % 24)::INTEGER AS hour_of_day,
    count(*) FILTER (src < dst) AS forward_readings,
    count(*) FILTER (src > dst) AS backward_readings,
    avg(congestion_ratio) FILTER (src < dst) AS forward_ratio,
    avg(congestion_ratio) FILTER (src > dst) AS backward_ratio,
    forward_ratio - backward_ratio AS imbalance
FROM clean_readings JOIN ends USING (point)
WHERE NOT roadClosure
GROUP BY 1, 2, 3, 4, 5
HAVING forward_readings > 0 AND backward_readings > 0
