-- uses: topic_messages
SELECT
    msg_partition, msg_offset, msg_time, point, currentSpeed, freeFlowSpeed, currentTravelTime,
    freeFlowTravelTime, confidence, roadClosure, frc,
    from_json(doc -> 'coordinates', '[{"latitude": "DOUBLE", "longitude": "DOUBLE"}]') AS path,
    currentSpeed >= 0 AND freeFlowSpeed > 0 AND NOT isnan(currentSpeed + freeFlowSpeed)
        AND currentTravelTime > 0 AND freeFlowTravelTime > 0 AS sound
FROM topic_messages
WHERE feed = 'graph'
