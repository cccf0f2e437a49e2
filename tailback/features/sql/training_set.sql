-- uses: complete_features
SELECT * EXCLUDE (road_closure_flag) FROM complete_features
