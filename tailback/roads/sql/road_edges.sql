-- uses: coordinate_pairs
SELECT * REPLACE (
    coalesce(congestion_ratio, 0) AS congestion_ratio, coalesce(delay_seconds, 0) AS delay_seconds
)
FROM (SELECT DISTINCT * EXCLUDE (same_message) FROM coordinate_pairs)
