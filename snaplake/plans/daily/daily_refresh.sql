WITH outcomes AS (
    SELECT run_at,
        CASE WHEN NOT published THEN 'bronze_failed'
            WHEN run_at IN (SELECT run_at FROM sound_runs WHERE origin = 'fetched') THEN 'refreshed'
            ELSE 'silver_refused' END AS outcome
    FROM fetched_runs
)
SELECT run_at, outcome, mart, if(mart = 'location', s.payload.state, s.payload.brewery_type) AS group_value,
    count(*) AS total_count
FROM marts, outcomes JOIN parsed_snapshots s USING (run_at) LEFT JOIN silver_breweries USING (id)
WHERE outcome = 'refreshed' AND origin = 'fetched'
GROUP BY ALL
UNION ALL
SELECT run_at, outcome, NULL, NULL, NULL FROM outcomes WHERE outcome <> 'refreshed'
