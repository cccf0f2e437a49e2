-- uses: clean_readings
WITH jammed AS (
    SELECT *, msg_time > lag(msg_time) OVER (PARTITION BY point ORDER BY msg_time)
                         + INTERVAL 10 MINUTE AS after_pause
    FROM clean_readings
    WHERE roadClosure OR congestion_ratio < 0.6
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY point ORDER BY msg_time) AS pauses
    FROM jammed
)
SELECT
    point, min(msg_time) AS first_at, max(msg_time) AS last_at, count(*) AS readings,
    min(congestion_ratio) AS min_ratio, max(delay_seconds) AS max_delay
FROM numbered
GROUP BY point, pauses
HAVING last_at + INTERVAL 20 MINUTE <= (SELECT max(msg_time) FROM jammed)
