-- Nearest public and nearest private elementary school per building, all pairs.
WITH b AS (SELECT id AS building_id, latitude, longitude FROM buildings), s AS (
    SELECT school_id, sector, latitude, longitude,
           (sector = 'PUBLIC' AND level IN ('ELEMENTARY', 'PREKINDERGARTEN')) OR (sector = 'PRIVATE' AND level = '1') AS elem
    FROM schools
), p_raw AS (
    SELECT b.building_id, s.sector, coalesce(s.elem, false) AS elem,
           sin(radians(s.latitude - b.latitude) / 2) AS sa,
           sin(radians(s.longitude - b.longitude) / 2) AS so,
           cos(radians(b.latitude)) * cos(radians(s.latitude)) AS cc
    FROM b, s WHERE TRUE
), p AS (
    SELECT *, CAST(round(TRY_CAST(12742.0 * asin(sqrt(CASE WHEN sa * sa + cc * so * so > 1 THEN 1.0 ELSE sa * sa + cc * so * so END)) AS DECIMAL(38,9)), 2) AS DOUBLE) AS d
    FROM p_raw
)
SELECT b.building_id, min(CASE WHEN p.elem AND p.sector = 'PUBLIC' THEN p.d END) AS closest_public_elem_school_km, min(CASE WHEN p.elem AND p.sector = 'PRIVATE' THEN p.d END) AS closest_private_elem_school_km
FROM b LEFT JOIN p p ON p.building_id = b.building_id
GROUP BY b.building_id
