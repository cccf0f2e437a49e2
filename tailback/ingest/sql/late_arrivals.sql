WITH arrivals AS (
    SELECT
        msg_time,
        max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS clock,
        (epoch_us(clock) - epoch_us(msg_time)) / 1e6 AS lateness
    FROM (SELECT DISTINCT msg_partition, msg_offset, msg_time FROM traffic_events)
)
SELECT
    date_trunc('hour', msg_time) AS hour_start, count(*) AS records,
    count(*) FILTER (lateness > 0) AS out_of_order,
    count(*) FILTER (lateness > 600) AS over_10_minutes,
    count(*) FILTER (time_bucket(INTERVAL 10 MINUTE, msg_time) + INTERVAL 20 MINUTE <= clock)
        AS window_closed,
    max(lateness) AS max_lateness_seconds
FROM arrivals
GROUP BY ALL
