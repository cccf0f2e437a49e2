-- uses: filled_messages
SELECT
    point, time_bucket(INTERVAL 10 MINUTE, msg_time) AS window_start,
    count(*) FILTER (feed = 'flow') AS flow_messages,
    count(*) FILTER (feed = 'graph') AS graph_messages,
    avg(currentSpeed) FILTER (feed = 'flow') AS flow_speed,
    avg(currentSpeed) FILTER (feed = 'graph') AS graph_speed,
    if(min(feed) = max(feed), min(feed), 'both') AS seen_in
FROM filled_messages
WHERE passes_features
GROUP BY ALL
