WITH RECURSIVE ratings AS (SELECT * FROM members WHERE origin = 'landed' AND field_name = 'rating'),
accepted AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS step, run_at IN (SELECT run_at FROM ratings) AS rated
    FROM bronze_runs
    WHERE published_at IS NOT NULL
        AND run_at IN (SELECT run_at FROM bronze_pages)
        AND run_at NOT IN (SELECT run_at FROM drift WHERE origin = 'landed' AND field_name IS DISTINCT FROM 'rating')
        AND run_at NOT IN (SELECT run_at FROM ratings WHERE kind NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))
),
incoming AS (
    SELECT step, id, payload, try_cast(element ->> '$.rating' AS DOUBLE) AS rating
    FROM parsed_snapshots JOIN accepted USING (run_at)
    WHERE origin = 'landed'
),
tables AS (
    SELECT 0::BIGINT AS step, id, payload, created_at, updated_at, deleted_at, NULL::DOUBLE AS rating
    FROM stored FULL JOIN (SELECT DISTINCT id FROM incoming) USING (id)
    UNION ALL
    SELECT a.step, t.id, coalesce(s.payload, t.payload),
        CASE WHEN t.payload IS NULL THEN run_at ELSE created_at END,
        CASE
            WHEN (s.id IS NULL) = (deleted_at IS NULL) THEN run_at
            WHEN s.id IS NULL THEN updated_at
            WHEN s.payload IS DISTINCT FROM t.payload OR (rated AND s.rating IS DISTINCT FROM t.rating) THEN run_at
            ELSE updated_at
        END,
        CASE WHEN s.id IS NULL THEN coalesce(deleted_at, run_at) END,
        CASE WHEN s.id IS NOT NULL AND rated THEN s.rating ELSE t.rating END
    FROM tables t JOIN accepted a ON a.step = t.step + 1 LEFT JOIN incoming s ON s.step = a.step AND s.id = t.id
)
SELECT id, unnest(payload), created_at, updated_at, deleted_at, rating
FROM tables
WHERE step = (SELECT count(*) FROM accepted)
