SELECT run_at, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind)
    END AS json_kind,
    count(*) AS record_count, count(DISTINCT (feed_id, page)) AS page_count
FROM members
WHERE origin = 'landed'
GROUP BY ALL
