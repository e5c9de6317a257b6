WITH listed AS (
    SELECT run_at, feed_id, page, len(items)::INT AS record_count,
        list_distinct([lower(item ->> '$.id') FOR item IN items IF json_type(item, '$.id') = 'VARCHAR']) AS ids
    FROM raw_pages
    WHERE origin = 'landed' AND items IS NOT NULL
)
SELECT p.run_at, p.feed_id, p.page, p.record_count, len(p.ids)::INT AS distinct_ids,
    list_min(p.ids) AS min_id, list_max(p.ids) AS max_id,
    coalesce(len(list_intersect(p.ids, q.ids)), 0)::INT AS repeated_ids,
    coalesce(list_min(p.ids) <= list_max(q.ids), false) AS overlaps_previous
FROM listed p LEFT JOIN listed q ON q.run_at = p.run_at AND q.feed_id = p.feed_id AND q.page = p.page - 1
