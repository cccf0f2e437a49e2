-- uses: geometry_messages
SELECT * EXCLUDE (sound)
FROM geometry_messages
WHERE len(path) >= 2
QUALIFY row_number() OVER (
    PARTITION BY point, currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime
    ORDER BY msg_time, msg_partition, msg_offset
) = 1
