WITH moves AS (
    SELECT state, date_trunc('month', unnest([created_at, deleted_at])) AS month_start, unnest([1, -1]) AS step
    FROM silver_breweries
    WHERE created_at IS NOT NULL
),
months AS (
    SELECT state, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM moves
    GROUP BY state
)
SELECT m.state, m.month_start::DATE AS month_start, count(*) FILTER (step = 1) AS added,
    count(*) FILTER (step = -1) AS removed,
    sum(coalesce(sum(step), 0)) OVER (PARTITION BY m.state ORDER BY m.month_start)::BIGINT AS listed
FROM months m LEFT JOIN moves v ON v.state IS NOT DISTINCT FROM m.state AND v.month_start = m.month_start
GROUP BY m.state, m.month_start
