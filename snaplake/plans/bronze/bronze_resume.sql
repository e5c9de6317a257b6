WITH RECURSIVE steps AS (
    SELECT DISTINCT run_at, feed_id, 1 AS stage_try, 0 AS page, 0 AS tries, 0::BIGINT AS attempts,
        NULL::BIGINT AS planned_pages, 0::BIGINT AS landed_bytes
    FROM api_exchanges
    UNION ALL
    -- One request at a time: a useful answer leads to the next page, and any other to the next try.
    SELECT run_at, feed_id, stage_try + (NOT useful)::INT, page + useful::INT, stage_try,
        attempts + coalesce(attempt, 5), if(page = 0, ((total::HUGEINT + 199) // 200)::BIGINT, planned_pages),
        landed_bytes + if(useful AND page > 0, strlen(body), 0)
    FROM (
        SELECT *, try_cast(body AS JSON) AS document,
            CASE WHEN json_type(document, '$.total') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
                AND regexp_full_match(document ->> '$.total', '[0-9]+') THEN try_cast(document ->> '$.total' AS BIGINT)
            END AS total,
            if(page = 0, total IS NOT NULL, coalesce(json_array_length(document) > 0, false)) AS useful
        FROM steps LEFT JOIN exchanged_answers USING (run_at, feed_id, stage_try, page)
        WHERE stage_try <= 3 AND page <= coalesce(planned_pages, 0)
    )
),
final_steps AS (
    SELECT run_at, feed_id, tries, attempts, planned_pages, greatest(page - 1, 0)::BIGINT AS landed_pages, landed_bytes,
        coalesce(page > planned_pages, false) AS is_complete
    FROM steps
    QUALIFY attempts = max(attempts) OVER (PARTITION BY run_at, feed_id)
)
SELECT *, bool_and(is_complete) OVER run AND sum(landed_pages) OVER run > 0 AS published
FROM final_steps
WINDOW run AS (PARTITION BY run_at)
