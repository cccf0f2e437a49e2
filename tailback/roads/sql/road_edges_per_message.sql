-- uses: coordinate_pairs
SELECT DISTINCT * EXCLUDE (same_message) REPLACE (
    coalesce(congestion_ratio, 0) AS congestion_ratio, coalesce(delay_seconds, 0) AS delay_seconds
)
FROM coordinate_pairs
WHERE same_message
