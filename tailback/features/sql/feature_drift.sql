-- uses: complete_features, window_features
WITH sides AS (
    SELECT true AS training, COLUMNS('_10min')::DOUBLE FROM complete_features
    UNION ALL
    SELECT false, COLUMNS('_10min')::DOUBLE FROM window_features
), cells AS (
    UNPIVOT sides ON COLUMNS('_10min') INTO NAME column_name VALUE x
), cumulative AS (
    SELECT
        *,
        count(*) FILTER (training) OVER up_to / nullif(count(*) FILTER (training) OVER whole, 0)
        - count(*) FILTER (NOT training) OVER up_to
          / nullif(count(*) FILTER (NOT training) OVER whole, 0) AS difference
    FROM cells
    WINDOW whole AS (PARTITION BY column_name),
           up_to AS (PARTITION BY column_name ORDER BY x::VARCHAR::DECIMAL(24, 6))
)
SELECT
    column_name,
    count(*) FILTER (training) AS training_rows, count(*) FILTER (NOT training) AS live_rows,
    avg(x) FILTER (training) AS training_mean, avg(x) FILTER (NOT training) AS live_mean,
    max(abs(difference)) AS ks_distance
FROM cumulative
GROUP BY ALL
