SELECT run_at, count(*) FILTER (change = 'new') AS new_rows, count(*) FILTER (change = 'updated') AS updated_rows,
    count(*) FILTER (change = 'deleted') AS deleted_rows, count(*) FILTER (change = 'reinserted') AS reinserted_rows,
    count(payload) AS stored_rows, count(payload) FILTER (deleted_at IS NULL) AS live_rows,
    count(change) > 0 AS rewritten
FROM runs LEFT JOIN merged_tables USING (run_no)
GROUP BY run_at
