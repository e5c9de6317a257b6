SELECT * FROM record_versions WHERE (SELECT max(run_at) FROM runs) IN (valid_from, valid_to)
