SELECT *, row_number() OVER (PARTITION BY mart ORDER BY group_value NULLS LAST) AS sort_position
FROM (
    SELECT mart, if(mart = 'location', state, brewery_type) AS group_value, count(*) AS total_count
    FROM silver_breweries, marts
    WHERE deleted_at IS NULL
    GROUP BY ALL
)
