-- uses: filled_messages
SELECT
    msg_partition, msg_offset, msg_time, point, currentSpeed, freeFlowSpeed, currentTravelTime,
    freeFlowTravelTime, confidence, roadClosure, frc, congestion_ratio, delay_seconds,
    traffic_condition
FROM filled_messages
WHERE feed = 'flow' AND passes_features
