SELECT run_at, field_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
    CASE WHEN null_count = row_count THEN 'all_null' WHEN field_name = 'name' AND null_count > 0 THEN 'has_nulls'
        ELSE 'pass' END AS verdict
FROM (SELECT run_at, COLUMNS(* EXCLUDE (record_id, run_at, feed_id, loaded_at))::VARCHAR FROM snapshot_records)
UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (run_at))))
GROUP BY run_at, field_name
