-- uses: clean_readings
SELECT
    point, msg_time AS last_seen,
    lead(msg_time) OVER (PARTITION BY point ORDER BY msg_time) AS resumed_at,
    (epoch_us(coalesce(resumed_at, max(msg_time) OVER ())) - epoch_us(msg_time)) / 1e6
        AS gap_seconds
FROM (SELECT DISTINCT point, msg_time FROM clean_readings)
QUALIFY gap_seconds > 600
