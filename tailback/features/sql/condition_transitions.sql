-- uses: settled_windows
SELECT
    a.condition AS from_condition, b.condition AS to_condition, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.condition) AS probability
FROM settled_windows a
JOIN settled_windows b ON b.point = a.point AND b.window_start = a.window_start + INTERVAL 10 MINUTE
GROUP BY a.condition, b.condition
