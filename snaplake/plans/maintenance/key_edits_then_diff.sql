WITH kinds AS (
    SELECT id, arg_min(request_kind, list_position(['purge', 'retire', 'prefix'], request_kind)) AS kind
    FROM key_requests
    WHERE request_kind IN ('purge', 'retire', 'prefix')
    GROUP BY id
),
edited AS (
    SELECT id, deleted_at IS NULL AND kind IS DISTINCT FROM 'retire' AS live,
        CASE kind
            WHEN 'prefix' THEN struct_update(payload, name := 'TEST_UPDATED_' || name, state := 'TEST_STATE_' || state)
            ELSE payload
        END AS payload
    FROM stored LEFT JOIN kinds USING (id)
    WHERE kind IS DISTINCT FROM 'purge'
)
SELECT coalesce(kind, 'none') AS edit_kind,
    CASE
        WHEN s.id IS NULL THEN if(live, 'deleted', 'still_deleted')
        WHEN t.id IS NULL THEN 'new'
        WHEN NOT live THEN 'reinserted'
        ELSE if(s.payload IS DISTINCT FROM t.payload, 'updated', 'unchanged')
    END AS change_type,
    count(*) AS row_count
FROM edited t FULL JOIN first_snapshot s ON s.id = t.id LEFT JOIN kinds k ON k.id = coalesce(s.id, t.id)
GROUP BY ALL
