WITH announced AS (
    SELECT run_at, feed_id, planned_pages, landed_at AS announced_at
    FROM feed_plans JOIN bronze_metadata USING (run_at, feed_id)
    WHERE origin = 'landed'
)
SELECT run_at, feed_id, planned_pages, count(page) AS landed_pages,
    coalesce(count(*) FILTER (page BETWEEN 1 AND planned_pages) = planned_pages, false) AS is_complete,
    CASE WHEN is_complete THEN greatest(announced_at, max(landed_at) FILTER (page BETWEEN 1 AND planned_pages)) END
        AS completed_at
FROM announced FULL JOIN bronze_pages USING (run_at, feed_id)
GROUP BY run_at, feed_id, planned_pages, announced_at
