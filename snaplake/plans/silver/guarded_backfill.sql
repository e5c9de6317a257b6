WITH RECURSIVE contents AS (
    SELECT 0::BIGINT AS run_no, id, unnest(payload) FROM stored WHERE deleted_at IS NULL
    UNION ALL
    SELECT run_no, id, unnest(payload) FROM snapshots
),
filled AS (
    SELECT *
    FROM (SELECT run_no, count(COLUMNS(* EXCLUDE (run_no, id))) FROM contents GROUP BY run_no)
    UNPIVOT (n FOR field_name IN (COLUMNS(* EXCLUDE (run_no))))
),
lossy AS (
    SELECT DISTINCT run_no FROM filled
    WHERE n = 0 AND field_name IN (SELECT field_name FROM filled WHERE run_no = 0 AND n > 0)
),
short AS (
    SELECT b.run_no AS baseline, r.run_no
    FROM (SELECT DISTINCT run_no, id FROM contents WHERE id IS NOT NULL) b
    JOIN runs r ON r.run_no > b.run_no
    LEFT JOIN snapshots s ON s.run_no = r.run_no AND s.id = b.id
    GROUP BY ALL
    HAVING count(*) FILTER (s.id IS NULL) * 10 > count(*)
),
verdicts AS (
    SELECT 0::BIGINT AS run_no, 0::BIGINT AS last_accepted
    UNION ALL
    SELECT r.run_no, if(lossy.run_no IS NULL AND short.run_no IS NULL, r.run_no, last_accepted)
    FROM verdicts v
    JOIN runs r ON r.run_no = v.run_no + 1
    LEFT JOIN lossy ON lossy.run_no = r.run_no
    LEFT JOIN short ON short.run_no = r.run_no AND short.baseline = last_accepted
),
guarded_tables AS (
    SELECT 0::BIGINT AS run_no, id, payload, created_at, updated_at, deleted_at
    FROM stored FULL JOIN (SELECT DISTINCT id FROM snapshots) USING (id)
    UNION ALL
    SELECT run_no, id,
        if(arrives, incoming, payload),
        if(arrives AND payload IS NULL, run_at, created_at),
        if(arrives OR leaves, run_at, updated_at),
        CASE WHEN leaves THEN run_at WHEN NOT arrives THEN deleted_at END
    FROM (
        SELECT v.run_no, t.* EXCLUDE (run_no), s.payload AS incoming, v.run_no = last_accepted AS accepted,
            accepted AND s.id IS NOT NULL
                AND (deleted_at IS NOT NULL OR s.payload IS DISTINCT FROM t.payload) AS arrives,
            accepted AND s.id IS NULL AND deleted_at IS NULL AND t.payload IS NOT NULL AS leaves
        FROM guarded_tables t
        JOIN verdicts v ON v.run_no = t.run_no + 1
        LEFT JOIN snapshots s ON s.run_no = v.run_no AND s.id = t.id
    ) JOIN runs USING (run_no)
)
SELECT id, unnest(payload), created_at, updated_at, deleted_at
FROM guarded_tables
WHERE run_no = (SELECT count(*) FROM runs) AND payload IS NOT NULL
