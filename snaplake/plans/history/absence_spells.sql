WITH missing AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY id ORDER BY run_no) AS stretch
    FROM (
        SELECT id, run_no, run_at
        FROM (SELECT id, min(run_no) AS first_run_no FROM snapshots GROUP BY id) JOIN runs ON run_no > first_run_no
    ) ANTI JOIN snapshots USING (id, run_no)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY missing_from)::INT AS spell_no, missing_from,
    run_at AS returned_at, missed_runs
FROM (
    SELECT id, min(run_at) AS missing_from, max(run_no) + 1 AS run_no, count(*)::INT AS missed_runs
    FROM missing
    GROUP BY id, stretch
) LEFT JOIN runs USING (run_no)
