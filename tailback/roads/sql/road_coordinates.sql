-- uses: road_observations
SELECT
    msg_partition, msg_offset, idx::INTEGER AS idx, point, currentSpeed, freeFlowSpeed,
    currentTravelTime, freeFlowTravelTime, entry.latitude, entry.longitude
FROM (SELECT *, unnest(range(len(path))) AS idx, unnest(path) AS entry FROM road_observations)
