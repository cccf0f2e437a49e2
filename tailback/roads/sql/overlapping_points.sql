-- uses: road_segments
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY point) AS size
    FROM (SELECT DISTINCT trim(point, ' ') AS point, src, dst FROM road_segments)
)
SELECT
    a.point AS point_a, b.point AS point_b, a.size AS segments_a, b.size AS segments_b,
    count(*) AS shared_segments, count(*) / (a.size + b.size - count(*)) AS overlap
FROM held a JOIN held b ON a.src = b.src AND a.dst = b.dst AND a.point < b.point
GROUP BY a.point, b.point, a.size, b.size
HAVING overlap >= 0.5
