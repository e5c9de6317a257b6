WITH RECURSIVE feeds AS (
    SELECT f.run_at, coalesce(landed = planned_pages OR stop.page > 1, false) AS is_sound
    FROM (
        SELECT run_at, feed_id, planned_pages, count(page) AS landed
        FROM feed_plans LEFT JOIN exchanged_pages USING (run_at, feed_id)
        WHERE origin = 'exchanged'
        GROUP BY ALL
    ) f
    LEFT JOIN exchanged_answers stop
        ON (stop.run_at, stop.feed_id, stop.stage_try, stop.page) = (f.run_at, f.feed_id, 1, landed + 1)
),
delivered AS MATERIALIZED (SELECT run_at, id, payload FROM parsed_snapshots WHERE origin = 'exchanged'),
with_nulls AS (
    SELECT run_at
    FROM (
        SELECT run_at, count(*) AS records, count(COLUMNS(* EXCLUDE run_at))
        FROM (SELECT run_at, unnest(payload) FROM delivered)
        GROUP BY run_at
    )
    WHERE name < records OR least(*COLUMNS(* EXCLUDE run_at)) = 0
),
tried AS MATERIALIZED (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_no, run_at IN (FROM with_nulls) AS has_nulls,
        CASE
            WHEN NOT bool_and(is_sound) THEN 'bronze_failed'
            WHEN run_at NOT IN (SELECT run_at FROM sound_runs WHERE origin = 'exchanged') THEN 'silver_refused'
        END AS failure
    FROM feeds
    GROUP BY run_at
),
-- The live rows if a run is the last one merged. Run 0 stands for none.
live_rows AS MATERIALIZED (
    SELECT 0::BIGINT AS run_no, id, payload FROM stored WHERE deleted_at IS NULL
    UNION ALL
    SELECT run_no, id, d.payload FROM delivered d JOIN tried USING (run_at) LEFT JOIN stored USING (id)
),
lacking AS MATERIALIZED (
    SELECT l.run_no AS baseline, t.run_no, count(*) AS live, count(*) FILTER (d.id IS NULL) AS missing
    FROM live_rows l
    JOIN tried t ON t.run_no > l.run_no
    LEFT JOIN delivered d ON d.run_at = t.run_at AND d.id = l.id
    GROUP BY ALL
),
verdicts AS (
    SELECT 0::BIGINT AS run_no, NULL::VARCHAR AS outcome, NULL::BIGINT AS would_delete, 0::BIGINT AS last_merged
    UNION ALL
    SELECT t.run_no,
        coalesce(failure, if(4 * missing > live, 'held_deletes', if(has_nulls, 'held_nulls', 'refreshed'))) AS found,
        if(failure IS NULL, coalesce(missing, 0), NULL),
        if(found = 'refreshed', t.run_no, last_merged)
    FROM verdicts v
    JOIN tried t ON t.run_no = v.run_no + 1
    LEFT JOIN lacking ON lacking.run_no = t.run_no AND baseline = last_merged
)
SELECT run_at, outcome, would_delete, mart,
    if(mart = 'location', payload.state, payload.brewery_type) AS group_value, count(*) AS total_count
FROM verdicts JOIN tried USING (run_no) JOIN live_rows ON live_rows.run_no = last_merged, marts
GROUP BY ALL
