WITH documents AS (
    SELECT
        *,
        -- DuckDB accepts NaN and Infinity outside of strings; standard JSON does not.
        TRY_CAST(body AS JSON) IS NOT NULL AND NOT regexp_matches(
            regexp_replace(body, '"(\\.|[^"\\])*"', '', 'g'), 'NaN|Infinity'
        ) AS readable,
        json_extract(TRY_CAST(body AS JSON), '$.flowSegmentData') AS doc
    FROM flow_responses
)
SELECT
    *,
    CASE WHEN json_type(doc, '$.currentSpeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN TRY_CAST(doc ->> 'currentSpeed' AS DOUBLE) END AS currentSpeed,
    CASE WHEN json_type(doc, '$.freeFlowSpeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN TRY_CAST(doc ->> 'freeFlowSpeed' AS DOUBLE) END AS freeFlowSpeed,
    CASE WHEN json_type(doc, '$.currentTravelTime') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(doc ->> 'currentTravelTime' AS INTEGER) END AS currentTravelTime,
    CASE WHEN json_type(doc, '$.freeFlowTravelTime') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(doc ->> 'freeFlowTravelTime' AS INTEGER) END AS freeFlowTravelTime,
    CASE WHEN json_type(doc, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN TRY_CAST(doc ->> 'confidence' AS DOUBLE) END AS confidence,
    CASE WHEN json_type(doc, '$.roadClosure') = 'BOOLEAN'
         THEN TRY_CAST(doc ->> 'roadClosure' AS BOOLEAN) END AS roadClosure,
    CASE WHEN json_type(doc, '$.frc') = 'VARCHAR' THEN doc ->> 'frc' END AS frc
FROM documents
