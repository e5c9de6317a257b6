WITH matched AS (
    SELECT id, t.payload AS before, s.payload AS incoming, created_at, updated_at, deleted_at,
        (SELECT max(run_at) FROM runs) AS run_at,
        s.id IS NOT NULL AND (deleted_at IS NOT NULL OR s.payload IS DISTINCT FROM t.payload) AS arrives,
        s.id IS NULL AND deleted_at IS NULL AS leaves
    FROM stored t FULL JOIN last_snapshot s USING (id)
),
merged AS (
    SELECT id, if(arrives, incoming, before) AS payload,
        if(before IS NULL, run_at, created_at) AS created_at,
        if(arrives OR leaves, run_at, updated_at) AS updated_at,
        CASE WHEN leaves THEN run_at WHEN NOT arrives THEN deleted_at END AS deleted_at
    FROM matched
)
SELECT id, unnest(payload), created_at, updated_at, deleted_at,
    count(*) FILTER (deleted_at IS NULL) OVER (PARTITION BY payload.state) AS location_count,
    count(*) FILTER (deleted_at IS NULL) OVER (PARTITION BY payload.brewery_type) AS type_count
FROM merged
