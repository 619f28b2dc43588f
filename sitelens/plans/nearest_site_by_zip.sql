-- Median distance of each ZIP's buildings to the nearest site of each kind, all pairs.
WITH s AS (
    SELECT latitude, longitude, 'college' AS kind FROM colleges
    WHERE curroper = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL
    UNION ALL SELECT latitude, longitude, 'hospital' FROM hospitals WHERE status = 'OPEN'
    UNION ALL SELECT latitude, longitude, 'law_enforcement' FROM police_stations WHERE status = 'OPEN'
    UNION ALL SELECT latitude, longitude, 'public_school' FROM schools WHERE sector = 'PUBLIC'
    UNION ALL SELECT latitude, longitude, 'private_school' FROM schools WHERE sector = 'PRIVATE'
), p AS (
    SELECT b.id AS building_id, s.kind,
           sin(radians(s.latitude - b.latitude) / 2) AS sa,
           sin(radians(s.longitude - b.longitude) / 2) AS so,
           cos(radians(b.latitude)) * cos(radians(s.latitude)) AS cc
    FROM buildings b, s
    WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
), n AS (
    SELECT building_id, kind, min(CAST(round(TRY_CAST(12742.0 * asin(sqrt(CASE WHEN sa * sa + cc * so * so > 1 THEN 1.0 ELSE sa * sa + cc * so * so END)) AS DECIMAL(38,9)), 2) AS DOUBLE)) AS nearest_km
FROM p GROUP BY building_id, kind
), b AS (
    SELECT id AS building_id, CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS zip FROM buildings
)
SELECT b.zip,
       median(n.nearest_km) FILTER (WHERE n.kind = 'law_enforcement') AS median_law_enforcement_km,
       median(n.nearest_km) FILTER (WHERE n.kind = 'private_school') AS median_private_school_km,
       median(n.nearest_km) FILTER (WHERE n.kind = 'public_school') AS median_public_school_km,
       median(n.nearest_km) FILTER (WHERE n.kind = 'hospital') AS median_hospital_km,
       median(n.nearest_km) FILTER (WHERE n.kind = 'college') AS median_college_km
FROM b LEFT JOIN n USING (building_id) GROUP BY b.zip
