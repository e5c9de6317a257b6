SELECT id, unnest(payload), created_at, updated_at, deleted_at
FROM merged_tables
WHERE run_no = (SELECT count(*) FROM runs)
