SELECT 'flow' AS feed, *, decode(msg_key) AS message_key, decode(msg_value) AS message_text
FROM traffic_events
UNION ALL
SELECT 'graph', *, decode(msg_key), decode(msg_value)
FROM traffic_graph_events
