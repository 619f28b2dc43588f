-- Landlords owning a building that has a vendor record.
SELECT l.source_id, l.state, CAST(CASE WHEN l.phone_number IS NULL THEN 0 ELSE 1 END AS INTEGER) AS phone_available
FROM landlords l
WHERE l.source_id IN (
    SELECT b.landlord_source_id FROM buildings b
    WHERE b.source_id IN (SELECT building_source_id FROM vendor_matches)
)
