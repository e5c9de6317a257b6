-- Common table expressions that the statements beside the queries share.

declared_fields(field_name, expected_type) AS (
    VALUES ('id', 'UUID'), ('name', 'VARCHAR'), ('brewery_type', 'VARCHAR'), ('address_1', 'VARCHAR'),
        ('address_2', 'VARCHAR'), ('address_3', 'VARCHAR'), ('city', 'VARCHAR'), ('state_province', 'VARCHAR'),
        ('postal_code', 'VARCHAR'), ('country', 'VARCHAR'), ('longitude', 'DOUBLE'), ('latitude', 'DOUBLE'),
        ('phone', 'VARCHAR'), ('website_url', 'VARCHAR'), ('state', 'VARCHAR'), ('street', 'VARCHAR')
),

marts(mart) AS (VALUES ('location'), ('brewery_type')),

-- The stored table and the kept snapshots, with their payloads as structs.

stored AS (
    SELECT *, struct_pack(name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
        country, longitude, latitude, phone, website_url, state, street) AS payload
    FROM silver_breweries
),

runs AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_no FROM snapshot_records GROUP BY run_at
),

records AS (
    SELECT *, struct_pack(name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
        country, longitude, latitude, phone, website_url, state, street) AS payload
    FROM snapshot_records JOIN runs USING (run_at)
),

snapshots AS (
    SELECT * FROM records WHERE id IS NOT NULL QUALIFY record_id = max(record_id) OVER (PARTITION BY run_at, id)
),

first_snapshot AS (SELECT * FROM snapshots WHERE run_no = 1),

last_snapshot AS (SELECT * FROM snapshots WHERE run_no = (SELECT count(*) FROM runs)),

-- Every unbroken stretch of runs in which an id has the same payload.

stretches AS (
    SELECT id, payload, min(run_at) AS valid_from, max(run_no) + 1 AS run_no
    FROM (SELECT *, run_no - row_number() OVER (PARTITION BY id, payload ORDER BY run_no) AS stretch FROM snapshots)
    GROUP BY id, payload, stretch
),

record_versions AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY valid_from)::INT AS version_no, valid_from,
        run_at AS valid_to, unnest(payload)
    FROM stretches LEFT JOIN runs USING (run_no)
),

-- The stored table after each kept snapshot, merged one at a time. Ids still to come wait in it without a payload.

merged_tables AS (
    SELECT 0::BIGINT AS run_no, id, payload, created_at, updated_at, deleted_at, NULL::VARCHAR AS change
    FROM stored FULL JOIN (SELECT DISTINCT id FROM snapshots) USING (id)
    UNION ALL
    SELECT runs.run_no, id,
        CASE WHEN change IN ('new', 'updated', 'reinserted') THEN incoming ELSE payload END,
        CASE WHEN change = 'new' THEN run_at ELSE created_at END,
        CASE WHEN change IS NOT NULL THEN run_at ELSE updated_at END,
        CASE WHEN change = 'deleted' THEN run_at WHEN change IS NULL THEN deleted_at END,
        change
    FROM (
        SELECT t.run_no + 1 AS run_no, t.id, t.payload, s.payload AS incoming, created_at, updated_at, deleted_at,
            CASE
                WHEN s.id IS NULL THEN CASE WHEN deleted_at IS NULL AND t.payload IS NOT NULL THEN 'deleted' END
                WHEN t.payload IS NULL THEN 'new'
                WHEN deleted_at IS NOT NULL THEN 'reinserted'
                WHEN s.payload IS DISTINCT FROM t.payload THEN 'updated'
            END AS change
        FROM merged_tables t LEFT JOIN snapshots s ON s.run_no = t.run_no + 1 AND s.id = t.id
    ) JOIN runs USING (run_no)
),

-- What a correct client gets from the response log.

answers AS (
    SELECT run_at, feed_id, page, first(body ORDER BY attempt) AS body
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 5 AND http_status < 400
    GROUP BY ALL
),

exchanged_answers AS (
    SELECT run_at, feed_id, stage_try, page, min(attempt) AS attempt, first(body ORDER BY attempt) AS body
    FROM api_exchanges
    WHERE attempt BETWEEN 1 AND 5 AND http_status < 400
        AND per_page = if(page = 0, 0, 200) AND sort_by = if(page = 0, '', 'id:asc')
    GROUP BY ALL
),

raw_metadata AS (
    SELECT 'landed' AS origin, run_at, feed_id, try_cast(body AS JSON) AS document FROM bronze_metadata
    UNION ALL
    SELECT 'fetched', run_at, feed_id, try_cast(body AS JSON)
    FROM (SELECT DISTINCT run_at, feed_id, 0 AS page FROM api_responses) LEFT JOIN answers USING (run_at, feed_id, page)
    UNION ALL
    SELECT 'exchanged', run_at, feed_id, try_cast(body AS JSON)
    FROM (SELECT DISTINCT run_at, feed_id, 1 AS stage_try, 0 AS page FROM api_exchanges)
    LEFT JOIN exchanged_answers USING (run_at, feed_id, stage_try, page)
),

feed_plans AS (
    SELECT origin, run_at, feed_id,
        CASE WHEN json_type(document, '$.total') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
            AND regexp_full_match(document ->> '$.total', '[0-9]+') THEN try_cast(document ->> '$.total' AS BIGINT)
        END AS total,
        ((total::HUGEINT + 199) // 200)::BIGINT AS planned_pages
    FROM raw_metadata
),

fetched_pages AS (
    SELECT run_at, feed_id, page, body
    FROM answers JOIN feed_plans USING (run_at, feed_id)
    WHERE origin = 'fetched' AND page BETWEEN 1 AND planned_pages AND body <> ''
    QUALIFY page = row_number() OVER (PARTITION BY run_at, feed_id ORDER BY page)
),

exchanged_pages AS (
    SELECT run_at, feed_id, page, body
    FROM exchanged_answers JOIN feed_plans USING (run_at, feed_id)
    WHERE origin = 'exchanged' AND stage_try = 1 AND page BETWEEN 1 AND planned_pages AND body <> ''
    QUALIFY page = row_number() OVER (PARTITION BY run_at, feed_id ORDER BY page)
),

fetched_feeds AS (
    SELECT f.* EXCLUDE (origin),
        CASE
            WHEN total IS NULL THEN 'bad_metadata'
            WHEN landed_pages = planned_pages THEN 'complete'
            WHEN stop.page IS NULL THEN 'request_failed'
            WHEN stop.page = 1 THEN 'empty_first_page'
            ELSE 'truncated'
        END AS outcome
    FROM (
        SELECT feed_plans.*, count(page) AS landed_pages, coalesce(sum(strlen(body)), 0)::BIGINT AS landed_bytes
        FROM feed_plans LEFT JOIN fetched_pages USING (run_at, feed_id)
        WHERE origin = 'fetched'
        GROUP BY ALL
    ) f
    LEFT JOIN answers stop ON stop.run_at = f.run_at AND stop.feed_id = f.feed_id AND stop.page = landed_pages + 1
),

fetched_runs AS (
    SELECT run_at, bool_and(outcome IN ('complete', 'truncated')) AS published FROM fetched_feeds GROUP BY run_at
),

-- Raw pages, taken apart into elements, members and typed records.

raw_pages AS (
    SELECT origin, run_at, feed_id, page,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM (
        SELECT 'landed' AS origin, run_at, feed_id, page, body FROM bronze_pages
        UNION ALL
        SELECT 'fetched', * FROM fetched_pages
        UNION ALL
        SELECT 'exchanged', * FROM exchanged_pages
    )
),

elements AS (
    SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INT AS array_position, unnest(items) AS element
    FROM raw_pages
),

members AS (
    SELECT origin, run_at, feed_id, page, array_position, m.key AS field_name, m.type AS kind, expected_type,
        m.value ->> '$' AS text,
        CASE expected_type
            WHEN 'DOUBLE' THEN m.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            WHEN 'VARCHAR' THEN m.type = 'VARCHAR'
            WHEN 'UUID' THEN m.type = 'VARCHAR'
                AND regexp_full_match(m.value ->> '$', '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        END AS fits
    FROM (SELECT * FROM elements WHERE json_type(element) = 'OBJECT') e
    CROSS JOIN LATERAL json_each(e.element) m
    LEFT JOIN declared_fields ON declared_fields.field_name = m.key
),

parsed AS (
    SELECT origin, run_at, feed_id, page, array_position, element, coalesce(mistyped, false) AS mistyped,
        lower(v['id']) AS id,
        struct_pack(
            name := v['name'], brewery_type := v['brewery_type'], address_1 := v['address_1'],
            address_2 := v['address_2'], address_3 := v['address_3'], city := v['city'],
            state_province := v['state_province'], postal_code := v['postal_code'], country := v['country'],
            longitude := v['longitude']::DOUBLE, latitude := v['latitude']::DOUBLE, phone := v['phone'],
            website_url := v['website_url'], state := v['state'], street := v['street']
        ) AS payload
    FROM elements
    LEFT JOIN (
        SELECT origin, run_at, feed_id, page, array_position, bool_or(kind <> 'NULL' AND NOT fits) AS mistyped,
            map_from_entries(list((field_name, text)) FILTER (fits)) AS v
        FROM members
        GROUP BY ALL
    ) USING (origin, run_at, feed_id, page, array_position)
),

parsed_snapshots AS (
    SELECT * FROM parsed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, run_at, id ORDER BY feed_id DESC, page DESC, array_position DESC
    ) = 1
),

drift AS (
    SELECT origin, run_at, 'added' AS issue, field_name, expected_type, count(*) AS affected
    FROM members WHERE expected_type IS NULL GROUP BY ALL
    UNION ALL
    SELECT origin, run_at, 'type_mismatch', field_name, expected_type, count(*)
    FROM members WHERE kind <> 'NULL' AND NOT fits GROUP BY ALL
    UNION ALL
    SELECT origin, run_at, 'missing', field_name, expected_type,
        (
            SELECT count(*) FROM elements e
            WHERE (e.origin, e.run_at) = (r.origin, r.run_at) AND json_type(element) = 'OBJECT'
        )
    FROM (SELECT DISTINCT origin, run_at, declared_fields.* FROM raw_pages, declared_fields) r
    ANTI JOIN members USING (origin, run_at, field_name)
    UNION ALL
    SELECT origin, run_at, 'unreadable_page', NULL, NULL, count(*)
    FROM raw_pages
    WHERE items IS NULL OR len(list_filter(items, lambda item: json_type(item) <> 'OBJECT')) > 0
    GROUP BY ALL
),

sound_runs AS (SELECT DISTINCT origin, run_at FROM raw_pages ANTI JOIN drift USING (origin, run_at)),

pointer AS (SELECT 'landed' AS origin, max(run_at) AS run_at FROM bronze_runs WHERE published_at IS NOT NULL),

published_snapshot AS (
    SELECT * FROM parsed_snapshots JOIN pointer USING (origin, run_at) JOIN sound_runs USING (origin, run_at)
),

-- The located listings of the newest snapshot, and the distances of those within about two kilometres.

located AS (
    SELECT id, latitude, longitude FROM last_snapshot
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),

distances AS (
    SELECT a.id, b.id AS neighbour_id,
        round(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        ))))::INT AS distance_m
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02 AND a.id <> b.id
)
