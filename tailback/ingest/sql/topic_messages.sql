-- uses: topic_records
WITH documents AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(message_text AS JSON)) = 'OBJECT'
                   THEN TRY_CAST(message_text AS JSON) END AS doc
    FROM topic_records
)
SELECT
    *,
    doc ->> 'point' AS point,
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
    doc ->> 'frc' AS frc
FROM documents
