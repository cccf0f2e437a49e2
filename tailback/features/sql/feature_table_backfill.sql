-- uses: window_features
SELECT *, 'kept' AS merge_action
FROM feature_history ANTI JOIN window_features USING (point, window_start)
UNION ALL
SELECT *, 'replaced' FROM window_features SEMI JOIN feature_history USING (point, window_start)
UNION ALL
SELECT *, 'inserted' FROM window_features ANTI JOIN feature_history USING (point, window_start)
