WITH cleaned AS (
    SELECT t AS original, trim(regexp_replace(
        COLUMNS(t.* EXCLUDE (id, longitude, latitude, created_at, updated_at, deleted_at)), ' +', ' ', 'g'), ' ')
    FROM silver_breweries t
)
SELECT original.id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
    original.longitude, original.latitude, phone, website_url, state, street,
    original.created_at, original.updated_at, original.deleted_at,
    len(list_filter([
        name <> original.name, brewery_type <> original.brewery_type, address_1 <> original.address_1,
        address_2 <> original.address_2, address_3 <> original.address_3, city <> original.city,
        state_province <> original.state_province, postal_code <> original.postal_code, country <> original.country,
        phone <> original.phone, website_url <> original.website_url, state <> original.state, street <> original.street
    ], lambda differs: differs))::INT AS cleaned_fields
FROM cleaned
