-- uses: clean_readings
SELECT
    *,
    TRY_CAST(split_part(point, ',', 1) AS DECIMAL(34, 28)) AS north,
    TRY_CAST(split_part(point, ',', 2) AS DECIMAL(34, 28)) AS east
FROM clean_readings
WHERE regexp_full_match(point, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?')
  AND abs(north) <= 90 AND abs(east) <= 180
