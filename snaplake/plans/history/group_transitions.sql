SELECT mart, from_value, to_value, count(*) AS moves, count(DISTINCT id) AS breweries, max(run_at) AS last_run_at
FROM (
    SELECT id, run_at, mart, if(mart = 'location', state, brewery_type) AS to_value,
        lag(to_value) OVER by_id AS from_value
    FROM snapshots, marts
    WINDOW by_id AS (PARTITION BY id, mart ORDER BY run_at)
    QUALIFY row_number() OVER by_id > 1
)
WHERE from_value IS DISTINCT FROM to_value
GROUP BY ALL
