SELECT field_name, spelling, count(*) AS row_count, sum(count(*)) OVER variants::BIGINT AS group_count,
    first_value(spelling) OVER (variants ORDER BY count(*) DESC, spelling) AS preferred
FROM (SELECT country, state, city, brewery_type FROM silver_breweries WHERE deleted_at IS NULL)
UNPIVOT (spelling FOR field_name IN (country, state, city, brewery_type))
GROUP BY field_name, spelling
WINDOW variants AS (PARTITION BY field_name, lower(trim(regexp_replace(spelling, ' +', ' ', 'g'), ' ')))
QUALIFY count(*) OVER variants > 1
