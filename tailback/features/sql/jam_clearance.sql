-- uses: settled_windows, congestion_episodes
WITH flowing AS (
    SELECT point, window_start FROM settled_windows
    WHERE NOT (avg_congestion_10min < 0.75 OR road_closure_flag = 1)
), jams AS (
    SELECT
        (epoch_us(episode_start) // 3600000000 % 24)::INTEGER AS start_hour,
        10 * windows AS minutes,
        afterwards.point IS NOT NULL AS is_cleared
    FROM congestion_episodes jam
    JOIN flowing earlier
        ON earlier.point = jam.point AND earlier.window_start = episode_start - INTERVAL 10 MINUTE
    LEFT JOIN flowing afterwards
        ON afterwards.point = jam.point AND afterwards.window_start = episode_end
), ages AS (
    SELECT start_hour, unnest(generate_series(10, max(minutes), 10))::INTEGER AS age_minutes
    FROM jams
    GROUP BY start_hour
), counted AS (
    SELECT
        start_hour, age_minutes,
        count(*) FILTER (minutes > age_minutes OR minutes = age_minutes AND is_cleared) AS at_risk,
        count(*) FILTER (minutes = age_minutes AND is_cleared) AS cleared,
        count(*) FILTER (minutes = age_minutes AND NOT is_cleared) AS lost
    FROM ages JOIN jams USING (start_hour)
    GROUP BY start_hour, age_minutes
)
SELECT *, product(if(at_risk = 0, 1, 1 - cleared / at_risk))
              OVER (PARTITION BY start_hour ORDER BY age_minutes) AS still_jammed
FROM counted
