-- Latest vendor record per building (NULL time first, lowest vendor id on ties).
WITH latest AS (
    SELECT building_source_id, vendor_id, last_date_updated, pricing_tier, building_class FROM (
        SELECT *, row_number() OVER (PARTITION BY building_source_id
                                     ORDER BY last_date_updated DESC NULLS FIRST, vendor_id ASC) AS rn
        FROM vendor_matches) v
    WHERE rn = 1
)
SELECT * FROM latest
