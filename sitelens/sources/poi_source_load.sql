-- All sites of the four sources with parsed ZIP and activity flag.
SELECT 'college' AS poi_type, unitid AS site_id, latitude, longitude, zip, CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS zip_num,
       coalesce(curroper = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL, false) AS active
FROM colleges
UNION ALL
SELECT 'hospital', hospital_id, latitude, longitude, zip, CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END, coalesce(status = 'OPEN', false) FROM hospitals
UNION ALL
SELECT 'law_enforcement', station_id, latitude, longitude, zip, CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END, coalesce(status = 'OPEN', false)
FROM police_stations
UNION ALL
SELECT CASE sector WHEN 'PUBLIC' THEN 'public_school' WHEN 'PRIVATE' THEN 'private_school' END, school_id,
       latitude, longitude, zip, CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END, true
FROM schools
