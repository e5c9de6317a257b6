WITH RECURSIVE bad AS (
    SELECT run_no FROM records GROUP BY run_no ORDER BY count(DISTINCT id), run_no LIMIT 1
),
tables_without_it AS (
    SELECT 0::BIGINT AS run_no, id, payload, created_at, updated_at, deleted_at
    FROM stored FULL JOIN (SELECT DISTINCT id FROM snapshots) USING (id)
    UNION ALL
    SELECT run_no, id,
        if(arrives, incoming, payload),
        if(arrives AND payload IS NULL, run_at, created_at),
        if(arrives OR leaves, run_at, updated_at),
        CASE WHEN leaves THEN run_at WHEN NOT arrives THEN deleted_at END
    FROM (
        SELECT t.run_no + 1 AS run_no, t.* EXCLUDE (run_no), s.payload AS incoming, bad.run_no IS NULL AS good,
            good AND s.id IS NOT NULL AND (deleted_at IS NOT NULL OR s.payload IS DISTINCT FROM t.payload) AS arrives,
            good AND s.id IS NULL AND deleted_at IS NULL AND t.payload IS NOT NULL AS leaves
        FROM tables_without_it t
        LEFT JOIN bad ON bad.run_no = t.run_no + 1
        LEFT JOIN snapshots s ON s.run_no = t.run_no + 1 AND s.id = t.id
    ) JOIN runs USING (run_no)
)
SELECT id, unnest(payload), created_at, updated_at, deleted_at,
    count(*) FILTER (deleted_at IS NULL) OVER (PARTITION BY payload.state) AS location_count,
    count(*) FILTER (deleted_at IS NULL) OVER (PARTITION BY payload.brewery_type) AS type_count
FROM tables_without_it
WHERE run_no = (SELECT count(*) FROM runs) AND payload IS NOT NULL
