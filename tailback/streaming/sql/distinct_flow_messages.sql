-- uses: topic_records
SELECT DISTINCT message_key, msg_time, message_text FROM topic_records WHERE feed = 'flow'
