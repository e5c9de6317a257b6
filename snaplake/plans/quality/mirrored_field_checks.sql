WITH pairs AS (
    SELECT run_at, 'state' AS field_name, 'state_province' AS mirror_name, state AS a, state_province AS b
    FROM snapshot_records
    UNION ALL
    SELECT run_at, 'street', 'address_1', street, address_1 FROM snapshot_records
),
compared AS (
    SELECT *, lower(trim(regexp_replace(a, ' +', ' ', 'g'), ' ')) = lower(trim(regexp_replace(b, ' +', ' ', 'g'), ' '))
        AS alike
    FROM pairs
)
SELECT run_at, field_name, mirror_name,
    count(*) FILTER (a IS NOT DISTINCT FROM b) AS equal_rows,
    count(*) FILTER (a <> b AND alike) AS respelled_rows,
    count(*) FILTER (NOT alike) AS conflicting_rows,
    count(*) FILTER (a IS NOT NULL AND b IS NULL) AS field_only_rows,
    count(*) FILTER (a IS NULL AND b IS NOT NULL) AS mirror_only_rows
FROM compared
GROUP BY ALL
