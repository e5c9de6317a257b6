WITH usable AS (
    SELECT * FROM parsed
    WHERE origin = 'landed' AND run_at = (SELECT max(run_at) FROM bronze_pages) AND id IS NOT NULL AND NOT mistyped
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_id DESC, page DESC, array_position DESC) = 1
)
SELECT t.id, unnest(coalesce(s.payload, t.payload)), created_at, coalesce(run_at, updated_at) AS updated_at,
    CASE WHEN s.id IS NULL THEN deleted_at END AS deleted_at
FROM stored t LEFT JOIN usable s ON s.id = t.id AND (deleted_at IS NOT NULL OR s.payload IS DISTINCT FROM t.payload)
UNION ALL
SELECT id, unnest(payload), run_at, run_at, NULL FROM usable ANTI JOIN stored USING (id)
