WITH latest AS (SELECT * FROM snapshots QUALIFY run_at = max(run_at) OVER (PARTITION BY id))
SELECT mart, if(mart = 'location', state, brewery_type) AS group_value,
    count(*) FILTER (run_at = newest) AS total_count, count(*) FILTER (run_at < newest) AS missing_count
FROM latest, marts, (SELECT max(run_at) AS newest FROM latest)
GROUP BY ALL
