-- The building table's job columns, unchanged.
SELECT id, source_id, latitude, longitude, zip, state, year_built, units, website, enrollment_status, territory,
       building_activation_date, landlord_source_id
FROM buildings
