SELECT run_at, id, unnest(payload), feed_id, page, copies
FROM parsed_snapshots
JOIN (SELECT origin, run_at, id, count(*) AS copies FROM parsed GROUP BY ALL) USING (origin, run_at, id)
WHERE origin = 'landed'
