SELECT state, count(*) FILTER (deleted_at IS NULL) AS live_rows,
    count(*) FILTER (deleted_at >= TIMESTAMP '2023-09-01') AS kept_tombstones,
    count(*) FILTER (deleted_at < TIMESTAMP '2023-09-01') AS expired_rows,
    min(deleted_at) FILTER (deleted_at >= TIMESTAMP '2023-09-01') AS oldest_kept_at
FROM silver_breweries
GROUP BY state
