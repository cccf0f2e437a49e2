-- uses: clean_readings
SELECT
    msg_partition, msg_offset, point, msg_time, currentSpeed,
    max(currentSpeed) OVER recent AS recent_max_speed, count(*) OVER recent AS recent_readings
FROM (SELECT DISTINCT * FROM clean_readings WHERE currentSpeed > 0)
WINDOW recent AS (
    PARTITION BY point ORDER BY epoch_us(msg_time) RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING
)
QUALIFY currentSpeed < recent_max_speed / 2
