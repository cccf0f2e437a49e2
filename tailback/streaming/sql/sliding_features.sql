-- uses: clean_readings
SELECT
    point,
    time_bucket(INTERVAL 10 MINUTE, msg_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 30 MINUTE AS window_end,
    avg(currentSpeed) AS mean_speed, avg(congestion_ratio) AS mean_ratio,
    avg(delay_seconds) AS mean_delay, min(currentSpeed) AS min_speed, count(*) AS readings
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM clean_readings)
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(msg_time) FROM clean_readings)
GROUP BY 1, 2
