-- uses: filled_messages
SELECT
    ingest_condition,
    traffic_condition AS feature_condition,
    CASE WHEN roadClosure THEN 'CLOSED'
         WHEN congestion_ratio < 0.5 THEN 'STAND_STILL'
         WHEN congestion_ratio < 0.75 THEN 'HEAVY'
         WHEN congestion_ratio < 0.98 THEN 'MODERATE'
         ELSE 'FREE_FLOW' END AS prediction_condition,
    count(*) AS readings, count(*) / sum(count(*)) OVER () AS share,
    min(congestion_ratio) AS min_ratio, max(congestion_ratio) AS max_ratio
FROM filled_messages
WHERE feed = 'flow' AND passes_features
GROUP BY 1, 2, 3
