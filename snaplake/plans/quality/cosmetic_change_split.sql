WITH cleaned AS (
    SELECT run_no, id, payload, (longitude, latitude, [
        trim(regexp_replace(text, ' +', ' ', 'g'), ' ')
        FOR text IN [name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
            phone, website_url, state, street]
    ]) AS clean
    FROM snapshots
),
shared AS (
    SELECT b.run_no, a.payload IS DISTINCT FROM b.payload AS changed, a.clean IS DISTINCT FROM b.clean AS really
    FROM cleaned a JOIN cleaned b ON b.id = a.id AND b.run_no = a.run_no + 1
)
SELECT run_at, count(changed) AS shared_ids, count(*) FILTER (changed) AS changed_ids,
    count(*) FILTER (changed AND NOT really) AS cosmetic_ids, count(*) FILTER (really) AS real_ids
FROM runs LEFT JOIN shared USING (run_no)
WHERE run_no > 1
GROUP BY run_at
