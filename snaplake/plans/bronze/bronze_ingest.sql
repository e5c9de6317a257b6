SELECT run_at, feed_id, strftime(run_at, '%Y%m%d-%H%M%S') AS run_dir, total, planned_pages, landed_pages, landed_bytes,
    outcome, published
FROM fetched_feeds JOIN fetched_runs USING (run_at)
