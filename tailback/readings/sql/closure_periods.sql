-- uses: clean_readings
WITH neighboured AS (
    SELECT
        *,
        lead(msg_time) OVER in_order AS next_time,
        count(*) FILTER (NOT roadClosure) OVER in_order AS open_before
    FROM (SELECT DISTINCT * FROM clean_readings)
    WINDOW in_order AS (PARTITION BY point ORDER BY msg_time, msg_partition, msg_offset)
)
SELECT
    point, (row_number() OVER (PARTITION BY point ORDER BY open_before))::INTEGER AS period_number,
    min(msg_time) AS closed_at, max(msg_time) AS last_closed_at,
    CASE WHEN count(next_time) = count(*) THEN max(next_time) END AS reopened_at,
    count(*) AS readings
FROM neighboured
WHERE roadClosure
GROUP BY point, open_before
