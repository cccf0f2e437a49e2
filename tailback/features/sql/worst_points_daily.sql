-- uses: settled_windows
WITH daily AS (
    SELECT
        window_start::DATE AS window_date, point,
        sum(traffic_events_10min)::BIGINT AS traffic_events,
        sum(avg_delay_10min * traffic_events_10min) / traffic_events AS mean_delay
    FROM settled_windows
    WHERE point <> 'UNKNOWN'
    GROUP BY 1, 2
    HAVING traffic_events > 0
), ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY window_date ORDER BY round(mean_delay, 6) DESC, point
    ))::INTEGER AS position
    FROM daily
)
SELECT a.window_date, a.position, a.point, a.mean_delay, a.traffic_events,
       b.position AS previous_position
FROM ranked a
LEFT JOIN ranked b ON b.point = a.point AND b.window_date + 1 = a.window_date
WHERE a.position <= 10
