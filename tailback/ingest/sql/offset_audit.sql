-- uses: topic_records
WITH offsets AS (
    SELECT
        feed, msg_partition, msg_offset, count(*) AS copies,
        coalesce(msg_offset - 1 - lag(msg_offset) OVER in_order, 0) AS skipped
    FROM topic_records
    GROUP BY feed, msg_partition, msg_offset
    WINDOW in_order AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
)
SELECT
    feed, msg_partition, sum(copies)::BIGINT AS deliveries, count(*) AS records,
    count(*) FILTER (copies > 1) AS redelivered_records,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (skipped > 0) AS gaps, sum(skipped)::BIGINT AS missing_offsets,
    max(skipped) AS longest_gap
FROM offsets
GROUP BY ALL
