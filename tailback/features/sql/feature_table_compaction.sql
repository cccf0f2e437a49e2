SELECT
    window_start::DATE AS window_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    count(DISTINCT point) AS points, sum(traffic_events_10min)::BIGINT AS traffic_events
FROM (SELECT *, count(*) AS copies FROM feature_history GROUP BY ALL)
GROUP BY ALL
