WITH RECURSIVE near AS (SELECT id, neighbour_id FROM distances WHERE distance_m <= 300),
cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 2),
reachable AS (
    SELECT id, id AS core_id FROM cores
    UNION
    SELECT neighbour_id, core_id FROM reachable JOIN cores USING (id) JOIN near USING (id)
)
SELECT id, id IN (SELECT id FROM cores) AS is_core, min(core_id) AS district_id
FROM located LEFT JOIN reachable USING (id)
GROUP BY id
