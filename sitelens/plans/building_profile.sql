-- Sampled buildings with their latest vendor labels and profile columns.
WITH latest AS (
    SELECT building_source_id, vendor_id, last_date_updated, pricing_tier, building_class FROM (
        SELECT *, row_number() OVER (PARTITION BY building_source_id
                                     ORDER BY last_date_updated DESC NULLS FIRST, vendor_id ASC) AS rn
        FROM vendor_matches) v
    WHERE rn = 1
)
SELECT l.vendor_id, b.source_id AS buildingid, l.pricing_tier AS property_pricingtier,
       CAST(CASE l.pricing_tier WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 END AS INTEGER) AS property_pricingtier_num,
       l.building_class AS inferred_building_class,
       CAST(CASE l.building_class WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 END AS INTEGER) AS inferred_building_class_num,
       b.latitude, b.longitude, b.zip, b.state, CAST(2022 - b.year_built AS INTEGER) AS building_age, b.units,
       CAST(CASE WHEN b.website IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS webpage_available,
       b.enrollment_status, b.territory, b.building_activation_date, b.landlord_source_id, b.id
FROM latest l JOIN buildings b ON b.source_id = l.building_source_id
