WITH punctual AS (
    SELECT * FROM records
    WHERE loaded_at <= run_at + INTERVAL 24 HOURS
    QUALIFY record_id = max(record_id) OVER (PARTITION BY run_at, id)
)
SELECT w.run_at, w.id, w.record_id, w.loaded_at, if(p.id IS NULL, 'added', 'replaced') AS correction,
    p.id IS NULL AND earlier.id IS NOT NULL AS false_delete
FROM snapshots w
LEFT JOIN punctual p ON p.run_at = w.run_at AND p.id = w.id
LEFT JOIN snapshots earlier ON earlier.run_no = w.run_no - 1 AND earlier.id = w.id
WHERE w.loaded_at > w.run_at + INTERVAL 24 HOURS AND w.payload IS DISTINCT FROM p.payload
