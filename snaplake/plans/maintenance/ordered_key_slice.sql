SELECT row_number() OVER (ORDER BY id) AS id_position, id
FROM silver_breweries
WHERE id IS NOT NULL
GROUP BY id
ORDER BY id
LIMIT 3 OFFSET 12
