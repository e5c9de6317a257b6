WITH cells AS (
    SELECT id, run_at, field_name, text, NULL::DOUBLE AS number
    FROM snapshots
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (name, brewery_type, address_1, address_2, address_3, city,
        state_province, postal_code, country, phone, website_url, state, street))
    UNION ALL
    SELECT id, run_at, field_name, NULL, number
    FROM snapshots UNPIVOT INCLUDE NULLS (number FOR field_name IN (longitude, latitude))
),
steps AS (
    SELECT *, struct_pack(text, number) AS cell, lag(cell) OVER by_field AS earlier, lead(cell) OVER by_field AS later
    FROM cells
    WINDOW by_field AS (PARTITION BY id, field_name ORDER BY run_at)
)
SELECT id, run_at, field_name, earlier.text AS old_text, text AS new_text, earlier.number AS old_number,
    number AS new_number, later IS NOT DISTINCT FROM earlier AS reverted
FROM steps
WHERE earlier IS NOT NULL AND cell IS DISTINCT FROM earlier
