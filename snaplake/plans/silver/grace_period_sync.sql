WITH RECURSIVE tables AS (
    SELECT run_no, id, payload, run_at AS created_at, run_at AS updated_at, NULL::TIMESTAMP AS deleted_at,
        0 AS missed_runs
    FROM snapshots
    QUALIFY run_no = min(run_no) OVER (PARTITION BY id)
    UNION ALL
    SELECT r.run_no, t.id, coalesce(s.payload, t.payload), created_at,
        CASE
            WHEN s.id IS NULL AND missed_runs = 1 THEN r.run_at
            WHEN s.id IS NOT NULL AND (deleted_at IS NOT NULL OR s.payload IS DISTINCT FROM t.payload) THEN r.run_at
            ELSE updated_at
        END,
        CASE WHEN s.id IS NOT NULL THEN NULL WHEN missed_runs = 1 THEN r.run_at ELSE deleted_at END,
        CASE WHEN s.id IS NULL THEN missed_runs + 1 ELSE 0 END
    FROM tables t JOIN runs r ON r.run_no = t.run_no + 1 LEFT JOIN snapshots s ON s.run_no = r.run_no AND s.id = t.id
)
SELECT id, unnest(payload), created_at, updated_at, deleted_at, missed_runs
FROM tables
WHERE run_no = (SELECT count(*) FROM runs)
