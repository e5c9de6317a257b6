WITH feeds AS (
    SELECT f.run_at, f.feed_id, total, planned_pages, planned_pages - count(page) AS missing,
        count(page) FILTER (coalesce(len(items), 0) = 0) AS unusable, sum(len(items)) AS landed
    FROM feed_plans f
    LEFT JOIN raw_pages p
        ON p.origin = f.origin AND p.run_at = f.run_at AND p.feed_id = f.feed_id AND page BETWEEN 1 AND planned_pages
    WHERE f.origin = 'landed'
    GROUP BY f.run_at, f.feed_id, total, planned_pages
)
SELECT run_at, count(*) AS feeds, count(*) - count(total) AS bad_feeds,
    coalesce(sum(planned_pages), 0)::BIGINT AS planned_pages,
    coalesce(sum(missing), 0)::BIGINT AS missing_pages,
    sum(unusable)::BIGINT AS unusable_pages,
    coalesce(sum(total), 0)::BIGINT AS announced_records,
    coalesce(sum(landed), 0)::BIGINT AS landed_records,
    bad_feeds = 0 AND missing_pages = 0 AND unusable_pages = 0 AND announced_records > 0 AS publishable
FROM feeds
GROUP BY run_at
