-- uses: road_edges_per_message
WITH moving AS (
    SELECT * FROM road_edges_per_message WHERE congestion_ratio > 0
), ranked AS (
    SELECT 'lowest_ratio' AS section, row_number() OVER (ORDER BY congestion_ratio, e) AS rank, *
    FROM moving e
    UNION ALL
    SELECT 'highest_delay', row_number() OVER (ORDER BY delay_seconds DESC, e), * FROM moving e
), worst AS (
    SELECT * FROM ranked QUALIFY rank = min(rank) OVER (PARTITION BY section, point)
)
SELECT
    section, (row_number() OVER (PARTITION BY section ORDER BY rank))::INTEGER AS position,
    * EXCLUDE (section, rank),
    concat(
        'Location: ', point, ' | Segment: ',
        src_latitude::VARCHAR::DECIMAL(18, 6), ',', src_longitude::VARCHAR::DECIMAL(18, 6), ' -> ',
        dst_latitude::VARCHAR::DECIMAL(18, 6), ',', dst_longitude::VARCHAR::DECIMAL(18, 6),
        ' | Congestion Ratio: ',
        coalesce(TRY_CAST(congestion_ratio::VARCHAR AS DECIMAL(18, 3))::VARCHAR, 'NaN'),
        ' | Delay: ', delay_seconds, ' seconds'
    ) AS report_line
FROM worst
QUALIFY position <= 10
