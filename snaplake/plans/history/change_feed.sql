WITH grid AS (
    SELECT r.run_at, k.id, s.payload,
        CASE
            WHEN r.run_no = first_run_no THEN 'new'
            WHEN s.id IS NOT NULL AND p.id IS NULL THEN 'reinserted'
            WHEN s.id IS NULL AND p.id IS NOT NULL THEN 'deleted'
            WHEN s.payload IS DISTINCT FROM p.payload THEN 'updated'
        END AS change_type
    FROM runs r
    CROSS JOIN (SELECT id, min(run_no) AS first_run_no FROM snapshots GROUP BY id) k
    LEFT JOIN snapshots s ON s.id = k.id AND s.run_no = r.run_no
    LEFT JOIN snapshots p ON p.id = k.id AND p.run_no = r.run_no - 1
)
SELECT run_at, id, change_type, unnest(payload) FROM grid WHERE change_type IS NOT NULL
