SELECT * FROM silver_breweries WHERE state IN ('Veskamond', '01', '')
