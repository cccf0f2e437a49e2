-- uses: road_coordinates
SELECT DISTINCT
    a.point,
    coalesce(a.latitude, 0) AS src_latitude, coalesce(a.longitude, 0) AS src_longitude,
    coalesce(b.latitude, 0) AS dst_latitude, coalesce(b.longitude, 0) AS dst_longitude,
    if(a.freeFlowSpeed > 0, a.currentSpeed / a.freeFlowSpeed, 0) AS congestion_ratio,
    a.currentTravelTime - a.freeFlowTravelTime AS delay_seconds,
    a.msg_partition = b.msg_partition AND a.msg_offset = b.msg_offset AS same_message
FROM road_coordinates a
JOIN road_coordinates b ON b.point = a.point AND b.idx = a.idx + 1
