-- Distinct vendor tier and class with A-D encoded 1-4.
SELECT DISTINCT vendor_id, pricing_tier, CAST(CASE pricing_tier WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 END AS INTEGER) AS pricing_tier_num,
       building_class, CAST(CASE building_class WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 END AS INTEGER) AS building_class_num
FROM vendor_matches
