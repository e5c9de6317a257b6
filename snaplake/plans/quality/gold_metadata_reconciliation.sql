WITH winners AS (
    SELECT element
    FROM elements JOIN pointer USING (origin, run_at)
    WHERE json_type(element, '$.id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY lower(element ->> '$.id') ORDER BY feed_id DESC, page DESC, array_position DESC
    ) = 1
),
paths(mart, field, section) AS (
    VALUES ('location', '$.state', '$.by_state'), ('brewery_type', '$.brewery_type', '$.by_type')
),
sections AS (
    SELECT mart, document -> section AS entries
    FROM paths, raw_metadata JOIN pointer USING (origin, run_at)
    WHERE json_type(document, section) = 'OBJECT'
)
SELECT mart, group_value, sum(gold)::BIGINT AS gold_count, sum(source)::BIGINT AS source_count,
    gold_count - source_count AS difference
FROM (
    SELECT mart, CASE WHEN json_type(element, field) = 'VARCHAR' THEN element ->> field END AS group_value,
        1 AS gold, 0 AS source
    FROM winners, paths
    UNION ALL
    SELECT mart, entry.key, 0, try_cast(entry.value AS BIGINT)
    FROM sections, json_each(entries) entry
    WHERE entry.type IN ('BIGINT', 'UBIGINT')
)
GROUP BY mart, group_value
