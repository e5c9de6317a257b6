SELECT page, count(*)::INT AS record_count, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT id, (row_number() OVER (ORDER BY id) + 199) // 200 AS page
    FROM silver_breweries
    WHERE deleted_at IS NULL AND id IS NOT NULL
)
GROUP BY page
