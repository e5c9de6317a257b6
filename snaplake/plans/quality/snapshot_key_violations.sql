SELECT run_at, id,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN count(DISTINCT payload) = 1 THEN 'repeated'
        ELSE 'conflicting'
    END AS issue,
    count(*) AS row_count, count(DISTINCT payload) AS payload_count,
    CASE WHEN id IS NOT NULL THEN max(record_id) END AS kept_record_id
FROM records
GROUP BY run_at, id
HAVING id IS NULL OR count(*) > 1
