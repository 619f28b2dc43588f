-- Site counts per parsed ZIP, one column per kind; a kind absent from a ZIP is NULL.
WITH sites AS (
    SELECT 'law_enforcement' AS poi, CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS zip FROM police_stations
    UNION ALL SELECT 'private_schools', CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END FROM schools WHERE sector = 'PRIVATE'
    UNION ALL SELECT 'public_schools', CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END FROM schools WHERE sector = 'PUBLIC'
    UNION ALL SELECT 'hospitals', CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END FROM hospitals
    UNION ALL SELECT 'colleges', CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END FROM colleges
), wide AS (
    SELECT zip,
           CAST(sum(CASE WHEN poi = 'law_enforcement' THEN 1 END) AS BIGINT) AS law_enforcement_cnt,
           CAST(sum(CASE WHEN poi = 'private_schools' THEN 1 END) AS BIGINT) AS private_school_cnt,
           CAST(sum(CASE WHEN poi = 'public_schools' THEN 1 END) AS BIGINT) AS public_school_cnt,
           CAST(sum(CASE WHEN poi = 'hospitals' THEN 1 END) AS BIGINT) AS hospital_cnt,
           CAST(sum(CASE WHEN poi = 'colleges' THEN 1 END) AS BIGINT) AS college_cnt
    FROM sites GROUP BY zip
)
SELECT * FROM wide
