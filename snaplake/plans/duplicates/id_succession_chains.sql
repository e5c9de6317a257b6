WITH RECURSIVE arrivals AS (
    SELECT run_no, run_at, name, street, city, min(id) AS id
    FROM (SELECT * FROM snapshots QUALIFY run_no = min(run_no) OVER (PARTITION BY id))
    GROUP BY ALL
    HAVING count(*) = 1
),
leavers AS (
    SELECT s.run_no + 1 AS run_no, name, street, city, min(s.id) AS predecessor_id
    FROM snapshots s ANTI JOIN snapshots later ON later.id = s.id AND later.run_no = s.run_no + 1
    GROUP BY ALL
    HAVING count(*) = 1
),
handovers AS (SELECT id, run_at, predecessor_id FROM arrivals JOIN leavers USING (run_no, name, street, city)),
chains AS (
    SELECT *, predecessor_id AS original_id, 1 AS hops FROM handovers
    UNION ALL
    SELECT c.id, c.run_at, c.predecessor_id, h.predecessor_id, hops + 1
    FROM chains c JOIN handovers h ON h.id = c.original_id
)
SELECT * FROM chains QUALIFY hops = max(hops) OVER (PARTITION BY id)
