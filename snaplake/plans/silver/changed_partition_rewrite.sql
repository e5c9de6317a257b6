WITH paired AS (
    SELECT t.payload AS earlier, coalesce(s.payload, t.payload) AS later,
        CASE WHEN s.id IS NULL THEN deleted_at IS NULL
            ELSE deleted_at IS NOT NULL OR s.payload IS DISTINCT FROM t.payload END AS changed
    FROM stored t FULL JOIN first_snapshot s ON s.id = t.id
)
SELECT state, count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'after') AS rows_after,
    CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'removed'
        WHEN bool_or(changed) THEN 'rewritten' ELSE 'untouched' END AS partition_action
FROM (
    SELECT earlier.state AS state, 'before' AS side, changed FROM paired WHERE earlier IS NOT NULL
    UNION ALL
    SELECT later.state, 'after', changed FROM paired
)
GROUP BY state
