-- uses: geometry_messages
SELECT DISTINCT
    * REPLACE (trim(point, ' ') AS point),
    list_sum([
        2 * 6371000 * asin(sqrt(
            sin(radians(path[i + 1].latitude - path[i].latitude) / 2) ** 2
            + cos(radians(path[i].latitude)) * cos(radians(path[i + 1].latitude))
              * sin(radians(path[i + 1].longitude - path[i].longitude) / 2) ** 2
        ))
        FOR i IN range(1, len(path))
    ]) AS length_m
FROM geometry_messages
WHERE point IS NOT NULL AND len(path) >= 2
  AND list_bool_and([c.latitude + c.longitude IS NOT NULL FOR c IN path])
