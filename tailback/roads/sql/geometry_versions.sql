-- uses: road_shapes
WITH compared AS (
    SELECT *, row_number() OVER in_order AS n,
           path IS DISTINCT FROM lag(path) OVER in_order AS changed
    FROM road_shapes
    WINDOW in_order AS (PARTITION BY point ORDER BY msg_time, msg_partition, msg_offset)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY point ORDER BY n) AS version
    FROM compared
)
SELECT
    point, version::INTEGER AS version_number, min(msg_time) AS valid_from,
    lead(min(msg_time)) OVER (PARTITION BY point ORDER BY version) AS valid_to,
    count(*) AS messages, min(len(path))::INTEGER AS num_coordinates, min(length_m) AS length_m
FROM numbered
GROUP BY point, version
