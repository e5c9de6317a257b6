SELECT * FROM silver_breweries WHERE id IN (SELECT id FROM key_requests WHERE request_kind = 'lookup')
