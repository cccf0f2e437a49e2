-- uses: clean_readings, road_shapes
WITH shapes AS (
    SELECT point, msg_time, arg_max(length_m, (msg_partition, msg_offset)) AS length_m
    FROM road_shapes
    GROUP BY ALL
)
SELECT
    r.msg_partition, r.msg_offset, r.point, r.msg_time, r.delay_seconds,
    s.msg_time AS geometry_time, s.length_m,
    r.delay_seconds / (nullif(s.length_m, 0) / 1609.344) AS delay_per_mile
FROM (SELECT DISTINCT * FROM clean_readings) r
ASOF LEFT JOIN shapes s ON r.point = s.point AND r.msg_time >= s.msg_time
