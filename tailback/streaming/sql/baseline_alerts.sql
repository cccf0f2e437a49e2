-- uses: clean_readings, settled_windows
WITH baselines AS (
    SELECT point, hour_of_day, median(avg_speed_10min) AS usual_speed, count(*) AS baseline_windows
    FROM settled_windows
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, r.point, msg_time, currentSpeed, usual_speed, baseline_windows
FROM clean_readings r JOIN baselines b ON b.point = r.point AND b.hour_of_day = hour(r.msg_time)
WHERE baseline_windows >= 6 AND currentSpeed > 0 AND currentSpeed < usual_speed / 2
