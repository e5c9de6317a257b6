WITH judged AS (
    SELECT run_at, feed_id, page, array_position, payload,
        CASE WHEN json_type(element) <> 'OBJECT' THEN 'not_object' WHEN id IS NULL THEN 'bad_id'
            WHEN mistyped THEN 'bad_type' ELSE 'ok' END AS verdict, id
    FROM parsed WHERE origin = 'landed'
    UNION ALL
    SELECT run_at, feed_id, page, 0, NULL, 'unreadable_page', NULL
    FROM raw_pages WHERE origin = 'landed' AND items IS NULL
)
SELECT run_at, feed_id, page, array_position, verdict, CASE WHEN verdict = 'ok' THEN id END AS id,
    unnest(CASE WHEN verdict = 'ok' THEN payload END)
FROM judged
