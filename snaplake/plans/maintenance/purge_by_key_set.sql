SELECT * FROM silver_breweries ANTI JOIN (SELECT id FROM key_requests WHERE request_kind = 'purge') USING (id)
