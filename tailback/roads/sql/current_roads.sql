-- uses: road_shapes
SELECT
    point, msg_time,
    path[1].latitude AS src_latitude, path[1].longitude AS src_longitude,
    path[-1].latitude AS dst_latitude, path[-1].longitude AS dst_longitude,
    len(path)::INTEGER AS num_coordinates, length_m, currentTravelTime, freeFlowTravelTime,
    currentSpeed / freeFlowSpeed AS congestion_ratio, roadClosure IS true AS closed
FROM road_shapes
WHERE sound
QUALIFY row_number() OVER (
    PARTITION BY point ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
