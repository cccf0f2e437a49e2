-- uses: settled_windows
WITH paired AS (
    SELECT
        *,
        lead(w) OVER (PARTITION BY point ORDER BY window_start) AS later,
        epoch_us(struct_extract(later, 'window_start')) - epoch_us(window_start) AS gap
    FROM settled_windows w
), holes AS (
    SELECT *, unnest(range(600000000, gap, 600000000)) AS elapsed
    FROM paired
    WHERE gap <= 3600000000
)
SELECT point, window_start, avg_speed_10min, avg_delay_10min, avg_congestion_10min,
       traffic_events_10min, false AS interpolated
FROM settled_windows
UNION ALL
SELECT
    point, window_start + to_microseconds(elapsed),
    avg_speed_10min + (later.avg_speed_10min - avg_speed_10min) * elapsed / gap,
    avg_delay_10min + (later.avg_delay_10min - avg_delay_10min) * elapsed / gap,
    avg_congestion_10min + (later.avg_congestion_10min - avg_congestion_10min) * elapsed / gap,
    0, true
FROM holes
