-- uses: filled_messages
SELECT
    message_key, point, currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime,
    confidence, roadClosure, frc, topic, msg_partition, msg_offset, msg_time, congestion_ratio,
    delay_seconds, ingest_condition AS traffic_condition
FROM filled_messages
WHERE feed = 'flow' AND passes_ingest
