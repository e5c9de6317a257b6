WITH paired AS (
    SELECT mart,
        CASE WHEN t.payload IS NOT NULL AND deleted_at IS NULL THEN [if(mart = 'location', t.state, t.brewery_type)] END
            AS earlier,
        CASE WHEN s.id IS NOT NULL THEN [if(mart = 'location', s.state, s.brewery_type)] END AS later
    FROM marts, (stored t FULL JOIN first_snapshot s ON s.id = t.id)
)
SELECT mart, member[1] AS group_value, count(*) FILTER (side = 'before') AS count_before,
    count(*) FILTER (side = 'after' AND moved) AS rows_in, count(*) FILTER (side = 'before' AND moved) AS rows_out,
    count(*) FILTER (side = 'after') AS count_after
FROM (
    SELECT mart, unnest([earlier, later]) AS member, unnest(['before', 'after']) AS side,
        earlier IS DISTINCT FROM later AS moved
    FROM paired
)
WHERE member IS NOT NULL
GROUP BY ALL
