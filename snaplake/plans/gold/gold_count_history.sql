WITH counts AS (
    SELECT run_at, mart, if(mart = 'location', state, brewery_type) AS group_value, count(*) AS listed
    FROM snapshots, marts
    GROUP BY ALL
)
SELECT r.run_at, g.mart, g.group_value, coalesce(listed, 0) AS total_count,
    total_count - lag(total_count) OVER (PARTITION BY g.mart, g.group_value ORDER BY r.run_at) AS count_change
FROM runs r
CROSS JOIN (SELECT DISTINCT mart, group_value FROM counts) g
LEFT JOIN counts c ON c.run_at = r.run_at AND c.mart = g.mart AND c.group_value IS NOT DISTINCT FROM g.group_value
