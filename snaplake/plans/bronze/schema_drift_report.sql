SELECT * EXCLUDE (origin) FROM drift WHERE origin = 'landed'
