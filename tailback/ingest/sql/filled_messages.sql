-- uses: topic_messages
WITH filled AS (
    SELECT
        * REPLACE (
            coalesce(trim(point, ' '), 'UNKNOWN') AS point,
            coalesce(nullif(currentSpeed, 'NaN'::DOUBLE), 0) AS currentSpeed,
            coalesce(nullif(freeFlowSpeed, 'NaN'::DOUBLE), 0) AS freeFlowSpeed,
            coalesce(currentTravelTime, 0) AS currentTravelTime,
            coalesce(freeFlowTravelTime, 0) AS freeFlowTravelTime,
            coalesce(nullif(confidence, 'NaN'::DOUBLE), 0) AS confidence,
            coalesce(roadClosure, false) AS roadClosure,
            coalesce(upper(trim(frc, ' ')), 'UNKNOWN') AS frc
        ),
        coalesce(point, frc) IS NULL AND roadClosure IS NULL AND coalesce(
            currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime, confidence
        ) IS NULL AS no_fields
    FROM topic_messages
)
SELECT
    *,
    currentSpeed / freeFlowSpeed AS congestion_ratio,
    currentTravelTime - freeFlowTravelTime AS delay_seconds,
    CASE WHEN roadClosure THEN 'CLOSED'
         WHEN congestion_ratio BETWEEN 0.20 AND 0.49 THEN 'MODERATE'
         WHEN congestion_ratio BETWEEN 0.50 AND 0.80 THEN 'HEAVY'
         WHEN congestion_ratio BETWEEN 0.81 AND 1.00 THEN 'STAND STILL'
         ELSE 'FREE_FLOW' END AS ingest_condition,
    CASE WHEN roadClosure THEN 'CLOSED'
         WHEN congestion_ratio < 0.3 THEN 'STAND STILL'
         WHEN congestion_ratio < 0.6 THEN 'HEAVY'
         WHEN congestion_ratio < 0.9 THEN 'MODERATE'
         ELSE 'FREE_FLOW' END AS traffic_condition,
    freeFlowSpeed > 0 AND confidence BETWEEN 0 AND 1 AND currentSpeed >= 0 AS passes_ingest,
    freeFlowSpeed > 0 AND confidence BETWEEN 0 AND 1 AND freeFlowTravelTime > 0 AS passes_features
FROM filled
