SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END
        AS location_level,
    grouping(brewery_type) = 0 AS by_type, country, state, city, brewery_type, count(*) AS total_count
FROM silver_breweries
WHERE deleted_at IS NULL
GROUP BY ROLLUP (country, state, city), ROLLUP (brewery_type)
HAVING count(*) > 0
