WITH labelled AS (
    SELECT coalesce(s.id, t.id) AS id, s.payload,
        CASE
            WHEN s.id IS NULL THEN CASE WHEN deleted_at IS NULL THEN 'deleted' ELSE 'still_deleted' END
            WHEN t.id IS NULL THEN 'new'
            WHEN deleted_at IS NOT NULL THEN 'reinserted'
            WHEN s.payload IS DISTINCT FROM t.payload THEN 'updated'
        END AS change_type
    FROM last_snapshot s FULL JOIN stored t ON s.id = t.id
)
SELECT id, unnest(payload), change_type = 'new' AS __new_record, change_type = 'deleted' AS __deleted_record,
    change_type = 'reinserted' AS __reinserted_record, change_type = 'updated' AS __updated_record, change_type
FROM labelled
WHERE change_type IS NOT NULL
