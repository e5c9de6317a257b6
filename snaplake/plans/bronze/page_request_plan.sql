SELECT run_at, feed_id, page, 200 AS per_page, 'id:asc' AS sort_by,
    least(200, total - (page - 1) * 200::BIGINT)::INT AS expected_records, landed_at IS NOT NULL AS landed
FROM (SELECT *, unnest(range(1, planned_pages + 1))::INT AS page FROM feed_plans WHERE origin = 'landed')
LEFT JOIN bronze_pages USING (run_at, feed_id, page)
