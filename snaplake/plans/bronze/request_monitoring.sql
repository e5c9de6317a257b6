SELECT run_at, feed_id, count(DISTINCT page) AS requests, count(*) AS attempts,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS warnings,
    count(*) FILTER (http_status = 429) AS throttled,
    count(DISTINCT page) - count(DISTINCT page) FILTER (http_status < 400) AS errors,
    coalesce(sum(strlen(body)) FILTER (http_status < 400), 0)::BIGINT AS received_bytes,
    max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM api_responses WHERE attempt BETWEEN 1 AND 5)
GROUP BY run_at, feed_id
