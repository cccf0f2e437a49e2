-- uses: complete_features
SELECT
    *,
    hour(window_start)::INTEGER AS hour_of_day,
    CASE WHEN isodow(window_start) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
    CASE WHEN road_closure_flag = 1 THEN 'CLOSED'
         WHEN avg_congestion_10min < 0.5 THEN 'STAND_STILL'
         WHEN avg_congestion_10min < 0.75 THEN 'HEAVY'
         WHEN avg_congestion_10min < 0.98 THEN 'MODERATE'
         ELSE 'FREE_FLOW' END AS condition
FROM complete_features
QUALIFY row_number() OVER (
    PARTITION BY point, window_start
    ORDER BY traffic_events_10min DESC, window_end DESC, avg_speed_10min DESC, avg_delay_10min DESC,
             avg_congestion_10min DESC, max_speed_10min DESC, min_speed_10min DESC,
             road_closure_flag DESC
) = 1
