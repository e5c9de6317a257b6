WITH final_rows AS (
    SELECT payload.state, payload.brewery_type, deleted_at IS NULL AS is_live
    FROM merged_tables
    WHERE run_no = (SELECT count(*) FROM runs) AND payload IS NOT NULL
)
SELECT 'silver' AS table_name, state AS group_value, count(*) AS file_rows, count(*) FILTER (is_live) AS live_rows
FROM final_rows GROUP BY state
UNION ALL
SELECT 'location', state, 1, count(*) FROM final_rows WHERE is_live GROUP BY state
UNION ALL
SELECT 'brewery_type', brewery_type, 1, count(*) FROM final_rows WHERE is_live GROUP BY brewery_type
