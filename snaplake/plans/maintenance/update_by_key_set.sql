SELECT t.* REPLACE (
    if(prefixed, 'TEST_UPDATED_' || name, name) AS name,
    if(prefixed, 'TEST_STATE_' || state, state) AS state,
    if(retired, TIMESTAMP '2024-03-15', updated_at) AS updated_at,
    if(retired, TIMESTAMP '2024-03-15', deleted_at) AS deleted_at
)
FROM silver_breweries t
LEFT JOIN (
    SELECT id, bool_or(request_kind = 'prefix') AS prefixed, bool_or(request_kind = 'retire') AS retired
    FROM key_requests
    GROUP BY id
) USING (id)
