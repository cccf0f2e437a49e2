-- uses: road_edges
WITH ends(latitude, longitude, other, leaves) AS (
    SELECT src_latitude, src_longitude, [dst_latitude, dst_longitude], true FROM road_edges
    UNION ALL
    SELECT dst_latitude, dst_longitude, [src_latitude, src_longitude], false FROM road_edges
)
SELECT
    latitude, longitude,
    count(*) FILTER (NOT leaves) AS in_degree, count(*) FILTER (leaves) AS out_degree,
    count(*) AS degree, count(DISTINCT other) FILTER (other <> [latitude, longitude]) AS neighbours
FROM ends
GROUP BY ALL
