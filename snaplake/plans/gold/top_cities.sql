SELECT country, state,
    row_number() OVER (PARTITION BY country, state ORDER BY total_count DESC, city)::INT AS city_rank,
    city, total_count, state_share
FROM (
    SELECT country, state, city, count(*) AS total_count,
        count(*) / sum(count(*)) OVER (PARTITION BY country, state) AS state_share
    FROM silver_breweries
    WHERE deleted_at IS NULL
    GROUP BY country, state, city
)
WHERE city IS NOT NULL
QUALIFY city_rank <= 3
