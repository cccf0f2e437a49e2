-- uses: topic_messages
SELECT
    message_key, point, currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime,
    confidence, roadClosure, frc, topic, msg_partition, msg_offset, msg_time
FROM topic_messages
WHERE feed = 'flow'
