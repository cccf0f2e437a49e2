-- uses: located_readings, geometry_messages
WITH points AS (
    SELECT DISTINCT point, split_part(point, ',', 1)::DOUBLE AS north,
                    split_part(point, ',', 2)::DOUBLE AS east
    FROM located_readings
), vertices AS (
    SELECT DISTINCT entry.latitude, entry.longitude
    FROM (SELECT unnest(path) AS entry FROM geometry_messages)
), distances AS (
    SELECT
        point, latitude, longitude,
        2 * 6371000 * asin(sqrt(
            sin(radians(latitude - north) / 2) ** 2
            + cos(radians(north)) * cos(radians(latitude)) * sin(radians(longitude - east) / 2) ** 2
        )) AS distance_m
    FROM points JOIN vertices ON latitude BETWEEN north - 0.01 AND north + 0.01
), nearest AS (
    SELECT * FROM distances
    WHERE round(distance_m * 1000) <= 250000
    QUALIFY row_number() OVER (
        PARTITION BY point ORDER BY round(distance_m * 1000), latitude, longitude
    ) = 1
)
SELECT point, latitude, longitude, distance_m FROM points LEFT JOIN nearest USING (point)
