SELECT fault, count(*) FILTER (applies) AS row_count, count(*) FILTER (applies AND deleted_at IS NULL) AS live_rows
FROM (
    UNPIVOT (
        SELECT deleted_at,
            id IS NULL AS null_key,
            id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 AS repeated_key,
            created_at IS NULL OR updated_at IS NULL AS missing_times,
            coalesce(updated_at < created_at OR deleted_at < created_at OR updated_at < deleted_at, false)
                AS disordered_times
        FROM silver_breweries
        UNION ALL
        -- A row without faults, so that an empty table gets its four zeros too.
        SELECT NULL, false, false, false, false
    ) ON null_key, repeated_key, missing_times, disordered_times INTO NAME fault VALUE applies
)
GROUP BY fault
