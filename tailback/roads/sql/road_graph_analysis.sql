-- uses: road_vertices, road_edges, road_degrees
SELECT 'vertex_count' AS section, 1 AS position, count(*) AS amount, NULL::VARCHAR AS point
FROM road_vertices
UNION ALL BY NAME
SELECT 'edge_count' AS section, 1 AS position, count(*) AS amount FROM road_edges
UNION ALL BY NAME
SELECT
    'top_connected' AS section,
    (row_number() OVER (ORDER BY degree DESC, latitude, longitude))::INTEGER AS position,
    degree AS amount, latitude AS src_latitude, longitude AS src_longitude
FROM road_degrees
QUALIFY position <= 10
UNION ALL BY NAME
SELECT 'lowest_ratio' AS section,
       (row_number() OVER (ORDER BY congestion_ratio, e))::INTEGER AS position, *
FROM road_edges e
QUALIFY position <= 10
UNION ALL BY NAME
SELECT 'highest_delay' AS section,
       (row_number() OVER (ORDER BY delay_seconds DESC, e))::INTEGER AS position, *
FROM road_edges e
QUALIFY position <= 10
