-- uses: topic_messages
WITH fields AS (
    SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM topic_messages
), judged AS (
    SELECT
        feed, field_name, msg_time,
        CASE field_name
            WHEN 'point' THEN point IS NULL
            WHEN 'currentSpeed' THEN currentSpeed IS NULL
            WHEN 'freeFlowSpeed' THEN freeFlowSpeed IS NULL
            WHEN 'currentTravelTime' THEN currentTravelTime IS NULL
            WHEN 'freeFlowTravelTime' THEN freeFlowTravelTime IS NULL
            WHEN 'confidence' THEN confidence IS NULL
            WHEN 'roadClosure' THEN roadClosure IS NULL
            WHEN 'frc' THEN frc IS NULL
            WHEN if(feed = 'graph', 'coordinates', NULL)
                THEN json_type(doc, '$.coordinates') <> 'ARRAY'
        END AS missing
    FROM fields
)
SELECT
    feed, field_name, missing IS NOT NULL AS declared, count(*) AS messages,
    sum(missing::INTEGER)::BIGINT AS unusable,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM judged
GROUP BY ALL
