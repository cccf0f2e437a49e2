-- uses: road_messages
SELECT
    (row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset))::INTEGER AS position,
    point, currentSpeed, freeFlowSpeed, num_coordinates
FROM road_messages
QUALIFY position <= 5
