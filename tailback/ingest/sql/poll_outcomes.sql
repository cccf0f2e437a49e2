-- uses: response_metrics
WITH polls AS (
    SELECT
        point, polled_at,
        CASE WHEN status_code IS NULL THEN 'no_answer'
             WHEN status_code <> 200 THEN 'http_errors'
             WHEN NOT readable THEN 'unreadable'
             WHEN currentSpeed + freeFlowSpeed + currentTravelTime + freeFlowTravelTime
                  + confidence IS NULL OR roadClosure IS NULL OR frc IS NULL THEN 'defaulted'
             ELSE 'complete' END AS outcome
    FROM response_metrics
)
SELECT
    point, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
    count(*) FILTER (outcome = 'no_answer') AS no_answer,
    count(*) FILTER (outcome = 'http_errors') AS http_errors,
    count(*) FILTER (outcome = 'unreadable') AS unreadable,
    count(*) FILTER (outcome = 'defaulted') AS defaulted,
    count(*) FILTER (outcome = 'complete') AS complete
FROM polls
GROUP BY ALL
