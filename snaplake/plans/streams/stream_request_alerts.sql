SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS attempts,
    count(*) FILTER (failed) AS failures, count(DISTINCT feed_id) FILTER (failed) AS failing_feeds,
    failures * 4 > attempts AS alert
FROM (
    SELECT feed_id, http_status IS NULL OR http_status >= 400 AS failed,
        time_bucket(INTERVAL 5 MINUTES, requested_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM api_responses)
)
GROUP BY window_start
