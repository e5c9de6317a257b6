WITH RECURSIVE sizes AS (
    SELECT run_no, run_at, count(DISTINCT id) AS id_count FROM records GROUP BY ALL
),
common AS (
    SELECT a.run_no AS earlier, b.run_no AS later, count(*) AS shared
    FROM snapshots a JOIN snapshots b ON a.id = b.id AND a.run_no < b.run_no
    GROUP BY ALL
),
verdicts AS (
    SELECT run_no, run_no AS next_baseline, run_at, id_count, NULL::TIMESTAMP AS baseline_run_at,
        0::BIGINT AS baseline_ids, 0::BIGINT AS missing_ids, true AS accepted
    FROM sizes WHERE run_no = 1
    UNION ALL
    SELECT run_no, if(accepted, run_no, baseline_no), run_at, id_count, baseline_run_at, baseline_ids, missing, accepted
    FROM (
        SELECT r.*, b.run_no AS baseline_no, b.run_at AS baseline_run_at, b.id_count AS baseline_ids,
            b.id_count - coalesce(shared, 0) AS missing, missing * 10 <= b.id_count AS accepted
        FROM verdicts v
        JOIN sizes r ON r.run_no = v.run_no + 1
        JOIN sizes b ON b.run_no = v.next_baseline
        LEFT JOIN common ON earlier = b.run_no AND later = r.run_no
    )
)
SELECT * EXCLUDE (run_no, next_baseline) FROM verdicts
