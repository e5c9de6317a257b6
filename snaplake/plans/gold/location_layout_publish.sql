SELECT country, state, city, count(*) AS total_count FROM silver_breweries WHERE deleted_at IS NULL GROUP BY ALL
