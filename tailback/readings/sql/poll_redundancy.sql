-- uses: clean_readings
WITH compared AS (
    SELECT
        point, msg_time,
        [currentSpeed, currentTravelTime, roadClosure::INTEGER] AS traffic,
        lag(traffic) OVER (PARTITION BY point ORDER BY msg_time, msg_partition, msg_offset) AS prior
    FROM (SELECT DISTINCT * FROM clean_readings)
), counted AS (
    SELECT
        point, count(*) AS readings, count(*) FILTER (traffic <> prior) AS changes,
        (epoch_us(max(msg_time)) - epoch_us(min(msg_time))) / 1e6 AS seconds
    FROM compared
    GROUP BY point
)
SELECT
    point, readings, changes,
    1 - changes / nullif(readings - 1, 0) AS unchanged_share,
    seconds / nullif(readings - 1, 0) AS seconds_per_reading,
    seconds / nullif(changes, 0) AS seconds_per_change
FROM counted
