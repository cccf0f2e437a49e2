-- uses: clean_readings
SELECT
    msg_partition, msg_offset, point, msg_time,
    lag(traffic_condition) OVER (PARTITION BY point ORDER BY msg_time, msg_partition, msg_offset)
        AS previous_condition,
    traffic_condition
FROM (SELECT DISTINCT * FROM clean_readings)
QUALIFY traffic_condition IS DISTINCT FROM previous_condition
