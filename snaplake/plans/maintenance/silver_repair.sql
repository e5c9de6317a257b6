SELECT id, unnest(payload), earliest AS created_at, latest AS updated_at, deleted_at, source_rows
FROM (
    SELECT *, min(least(created_at, updated_at, deleted_at)) OVER same_id AS earliest,
        max(greatest(created_at, updated_at, deleted_at)) OVER same_id AS latest, count(*) OVER same_id AS source_rows
    FROM stored
    WHERE id IS NOT NULL
    WINDOW same_id AS (PARTITION BY id)
    QUALIFY row_number() OVER (same_id ORDER BY updated_at DESC NULLS LAST, deleted_at DESC NULLS FIRST, payload) = 1
)
