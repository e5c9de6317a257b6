SELECT t.* REPLACE (
    if(deleted_at IS NULL, coalesce(retire_at, updated_at), updated_at) AS updated_at,
    coalesce(deleted_at, retire_at) AS deleted_at
)
FROM silver_breweries t
LEFT JOIN (
    SELECT id, bool_or(request_kind = 'purge') AS purged,
        min(requested_at) FILTER (request_kind = 'retire') AS retire_at
    FROM key_requests
    GROUP BY id
) USING (id)
WHERE purged IS NOT TRUE
