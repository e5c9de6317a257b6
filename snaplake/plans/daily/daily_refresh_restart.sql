WITH RECURSIVE accepted AS (
    SELECT origin, run_at, row_number() OVER (ORDER BY run_at) AS step
    FROM fetched_runs JOIN sound_runs USING (run_at)
    WHERE published AND origin = 'fetched'
),
incoming AS (SELECT step, id, payload FROM parsed_snapshots JOIN accepted USING (origin, run_at)),
tables AS (
    SELECT 0::BIGINT AS step, id, payload, created_at, updated_at, deleted_at
    FROM stored FULL JOIN (SELECT DISTINCT id FROM incoming) USING (id)
    UNION ALL
    SELECT a.step, t.id, coalesce(s.payload, t.payload),
        CASE WHEN t.payload IS NULL THEN run_at ELSE created_at END,
        CASE
            WHEN (s.id IS NULL) = (deleted_at IS NULL) THEN run_at
            WHEN s.id IS NOT NULL AND s.payload IS DISTINCT FROM t.payload THEN run_at
            ELSE updated_at
        END,
        CASE WHEN s.id IS NULL THEN coalesce(deleted_at, run_at) END
    FROM tables t JOIN accepted a ON a.step = t.step + 1 LEFT JOIN incoming s ON s.step = a.step AND s.id = t.id
)
SELECT id, unnest(payload), created_at, updated_at, deleted_at
FROM tables
WHERE step = (SELECT count(*) FROM accepted)
