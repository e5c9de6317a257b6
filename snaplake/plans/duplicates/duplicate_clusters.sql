WITH RECURSIVE contacts AS (
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        [
            nullif(lower(trim(regexp_replace(part, ' +', ' ', 'g'), ' ')), '')
            FOR part IN [country, city, postal_code, street]
        ] AS address
    FROM last_snapshot
),
links AS (
    SELECT a.id, b.id AS other FROM contacts a JOIN contacts b USING (digits)
    WHERE length(digits) >= 7 AND regexp_matches(digits, '[1-9]')
    UNION
    SELECT a.id, b.id FROM contacts a JOIN contacts b USING (address) WHERE list_count(address) = 4
),
reachable AS (
    SELECT id, id AS other FROM contacts
    UNION
    SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY id
