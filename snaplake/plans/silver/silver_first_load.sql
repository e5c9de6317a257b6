SELECT id, unnest(payload), run_at AS created_at, run_at AS updated_at, NULL::TIMESTAMP AS deleted_at
FROM published_snapshot
