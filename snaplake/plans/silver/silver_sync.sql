WITH accepted AS (SELECT max(run_at) AS as_of FROM pointer JOIN sound_runs USING (origin, run_at)),
judged AS (
    SELECT t.*, s.payload AS incoming, as_of,
        s.id IS NOT NULL AND (deleted_at IS NOT NULL OR s.payload IS DISTINCT FROM t.payload) AS overwritten,
        s.id IS NULL AND deleted_at IS NULL AND as_of IS NOT NULL AS deleted
    FROM accepted, stored t LEFT JOIN published_snapshot s ON s.id = t.id
)
SELECT id, unnest(CASE WHEN overwritten THEN incoming ELSE payload END), created_at,
    CASE WHEN overwritten OR deleted THEN as_of ELSE updated_at END AS updated_at,
    CASE WHEN deleted THEN as_of WHEN NOT overwritten THEN deleted_at END AS deleted_at
FROM judged
UNION ALL
SELECT id, unnest(payload), run_at, run_at, NULL FROM published_snapshot ANTI JOIN stored USING (id)
