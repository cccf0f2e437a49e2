-- uses: clean_readings, window_features
SELECT * FROM window_features
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(msg_time) FROM clean_readings)
