-- uses: clean_readings
SELECT point, msg_time, currentSpeed, congestion_ratio, delay_seconds, traffic_condition
FROM clean_readings
QUALIFY row_number() OVER (
    PARTITION BY point ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
