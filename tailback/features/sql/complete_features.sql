SELECT *
FROM feature_history
-- NaN is found by its text: DuckDB can optimise isnan away, since Parquet statistics leave NaN out.
WHERE COLUMNS(*) IS NOT NULL AND COLUMNS('_10min')::VARCHAR NOT LIKE '%nan'
