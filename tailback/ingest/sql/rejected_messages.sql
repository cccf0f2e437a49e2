-- uses: filled_messages
SELECT DISTINCT
    msg_partition, msg_offset, msg_time, message_text,
    CASE WHEN no_fields THEN 'no_fields'
         WHEN freeFlowSpeed <= 0 THEN 'free_flow_speed'
         WHEN confidence NOT BETWEEN 0 AND 1 THEN 'confidence'
         WHEN currentSpeed < 0 THEN 'negative_speed'
         ELSE 'free_flow_time' END AS reason,
    NOT passes_ingest AS dropped_by_ingest,
    NOT passes_features AS dropped_by_features
FROM filled_messages
WHERE feed = 'flow' AND NOT (passes_ingest AND passes_features)
