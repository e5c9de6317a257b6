WITH changes AS (
    SELECT run_at, id, payload, lag(payload) OVER (PARTITION BY id ORDER BY run_at) AS earlier
    FROM snapshots
    QUALIFY payload IS DISTINCT FROM earlier
)
SELECT run_at, id, row_number() OVER (PARTITION BY id ORDER BY run_at)::INT AS event_no,
    if(earlier IS NULL, 'new', 'updated') AS change_type,
    CASE WHEN earlier IS NOT NULL THEN array_to_string(list_filter(json_keys(to_json(payload)), lambda field:
        CASE field
            WHEN 'longitude' THEN payload.longitude IS DISTINCT FROM earlier.longitude
            WHEN 'latitude' THEN payload.latitude IS DISTINCT FROM earlier.latitude
            ELSE (to_json(payload) ->> field) IS DISTINCT FROM (to_json(earlier) ->> field)
        END), ',') END AS changed_fields
FROM changes
