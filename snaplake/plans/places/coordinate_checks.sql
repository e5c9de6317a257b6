WITH checked AS (
    SELECT id, country, state, city, latitude, longitude,
        CASE
            WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'incomplete'
            WHEN isnan(latitude) OR isnan(longitude) OR abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
        END AS issue
    FROM silver_breweries
    WHERE deleted_at IS NULL
),
valid AS (SELECT * FROM checked WHERE issue IS NULL AND latitude IS NOT NULL),
centres AS (
    SELECT country, state, city, list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS centre_latitude,
        list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS centre_longitude
    FROM valid
    GROUP BY country, state, city
    HAVING count(*) >= 5
)
SELECT *, NULL::DOUBLE AS distance_km FROM checked WHERE issue IS NOT NULL
UNION ALL
SELECT valid.* REPLACE ('far_from_city' AS issue),
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(centre_latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(centre_latitude))
            * pow(sin(radians(centre_longitude - longitude) / 2), 2)
    ))) AS distance_km
FROM valid JOIN centres USING (country, state, city)
WHERE distance_km > 100
