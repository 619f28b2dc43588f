-- ZIP population per site of each kind, per building.
WITH zd AS (
    SELECT zip_num, max(mhi) AS median_household_income, max(mfi) AS median_family_income,
           max(median_age) AS median_age, max(population) AS population,
           max(population_density) AS population_density
    FROM (SELECT CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS zip_num, CASE WHEN regexp_matches(regexp_replace(median_household_income, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(median_household_income, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS mhi,
                 CASE WHEN regexp_matches(regexp_replace(median_family_income, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(median_family_income, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS mfi, median_age, population, population_density
          FROM zip_facts) z
    WHERE zip_num IS NOT NULL GROUP BY zip_num
), sites AS (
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
SELECT b.id AS building_id,
       CAST(round(TRY_CAST(zd.population / nullif(w.public_school_cnt, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS population_per_public_school,
       CAST(round(TRY_CAST(zd.population / nullif(w.private_school_cnt, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS population_per_private_school,
       CAST(round(TRY_CAST(zd.population / nullif(w.hospital_cnt, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS population_per_hospital,
       CAST(round(TRY_CAST(zd.population / nullif(w.college_cnt, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS population_per_college,
       CAST(round(TRY_CAST(zd.population / nullif(w.law_enforcement_cnt, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS population_per_law_enforcement
FROM buildings b
LEFT JOIN zd ON zd.zip_num = CASE WHEN regexp_matches(regexp_replace(b.zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(b.zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END
LEFT JOIN wide w ON w.zip = CASE WHEN regexp_matches(regexp_replace(b.zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(b.zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END
