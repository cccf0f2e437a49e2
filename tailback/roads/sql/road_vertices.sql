-- uses: road_coordinates
SELECT *, row_number() OVER (ORDER BY latitude, longitude) - 1 AS vertex_id
FROM (
    SELECT DISTINCT coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude
    FROM road_coordinates
)
