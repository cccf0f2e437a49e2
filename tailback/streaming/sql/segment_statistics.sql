-- uses: road_segments
SELECT
    src.latitude AS src_latitude, src.longitude AS src_longitude,
    dst.latitude AS dst_latitude, dst.longitude AS dst_longitude,
    count(*) AS observations,
    avg(currentSpeed / freeFlowSpeed) AS mean_ratio, min(currentSpeed / freeFlowSpeed) AS min_ratio,
    max(currentTravelTime - freeFlowTravelTime) AS max_delay,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM road_segments
WHERE sound
GROUP BY ALL
