WITH asked AS (
    SELECT DISTINCT request_id, id, (SELECT max(run_at) FROM runs WHERE run_at <= requested_at) AS run_at
    FROM key_requests
    WHERE request_kind = 'lookup'
)
SELECT request_id, a.id, a.run_at,
    CASE WHEN s.run_at = a.run_at THEN 'live' WHEN s.run_at < a.run_at THEN 'deleted' ELSE 'unknown' END AS status,
    name, brewery_type, state
FROM asked a LEFT JOIN snapshots s ON s.id = a.id AND s.run_at <= a.run_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY s.run_at DESC) = 1
