-- uses: clean_readings
SELECT
    frc, hour_of_day, count(*) AS readings, count(DISTINCT point) AS points,
    avg(currentSpeed) AS mean_speed, avg(congestion_ratio) AS mean_ratio,
    avg(delay_seconds) AS mean_delay,
    avg((roadClosure OR congestion_ratio < 0.6)::INTEGER) AS jammed_share,
    avg(roadClosure::INTEGER) AS closed_share
FROM (SELECT *, hour(msg_time)::INTEGER AS hour_of_day FROM clean_readings)
GROUP BY CUBE (frc, hour_of_day)
HAVING count(*) > 0
