-- The 104-column feature table of the sampled buildings, all pairs for proximity.
WITH latest AS (
    SELECT building_source_id, vendor_id, last_date_updated, pricing_tier, building_class FROM (
        SELECT *, row_number() OVER (PARTITION BY building_source_id
                                     ORDER BY last_date_updated DESC NULLS FIRST, vendor_id ASC) AS rn
        FROM vendor_matches) v
    WHERE rn = 1
), prof AS (
    SELECT l.vendor_id, b.source_id AS buildingid, l.pricing_tier AS property_pricingtier,
           CAST(CASE l.pricing_tier WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 END AS INTEGER) AS property_pricingtier_num,
           l.building_class AS inferred_building_class,
           CAST(CASE l.building_class WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 END AS INTEGER) AS inferred_building_class_num,
           b.state, CAST(2022 - b.year_built AS INTEGER) AS building_age, b.units,
           CAST(CASE WHEN b.website IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS webpage_available,
           b.enrollment_status, b.territory, b.building_activation_date, b.id, CASE WHEN regexp_matches(regexp_replace(b.zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(b.zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS zip_num,
           CASE WHEN b.walk_score = -1 THEN NULL ELSE b.walk_score END AS walk_score,
           CASE WHEN b.transit_score = -1 THEN NULL ELSE b.transit_score END AS transit_score,
           CASE WHEN b.bike_score = -1 THEN NULL ELSE b.bike_score END AS bike_score
    FROM latest l JOIN buildings b ON b.source_id = l.building_source_id
), col AS (
    WITH b AS (SELECT id AS building_id, latitude, longitude FROM buildings), s AS (
    SELECT unitid, latitude, longitude, highdeg, CASE WHEN ccsizset IN (1,2,6,7,8,9,10,11) THEN 'small' WHEN ccsizset IN (3,12,13,14) THEN 'medium' WHEN ccsizset IN (4,5,15,16,17) THEN 'large' END AS college_size, CASE WHEN ccsizset IN (6,9,12,15) THEN 'nonresidential' WHEN ccsizset IN (7,10,13,16) THEN 'residential' WHEN ccsizset IN (8,11,14,17) THEN 'highly residential' END AS college_setting,
           coalesce(costt4_a, costt4_p) AS cost, c150_4 AS completion
    FROM colleges WHERE curroper = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL
), p_raw AS (
    SELECT b.building_id, s.unitid, s.highdeg, s.college_size, s.college_setting, s.cost, s.completion,
           sin(radians(s.latitude - b.latitude) / 2) AS sa,
           sin(radians(s.longitude - b.longitude) / 2) AS so,
           cos(radians(b.latitude)) * cos(radians(s.latitude)) AS cc
    FROM b, s WHERE TRUE
), p AS (
    SELECT *, CAST(round(TRY_CAST(12742.0 * asin(sqrt(CASE WHEN sa * sa + cc * so * so > 1 THEN 1.0 ELSE sa * sa + cc * so * so END)) AS DECIMAL(38,9)), 2) AS DOUBLE) AS d
    FROM p_raw
)
    SELECT b.building_id, min(p.d) AS closest_college_km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 1 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS college_cnt_1km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS college_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS college_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS college_cnt_10km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 25 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS college_cnt_25km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 50 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS college_cnt_50km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 75 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS college_cnt_75km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 1 AND p.highdeg = 4 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS graduate_deg_uni_cnt_1km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.highdeg = 4 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS graduate_deg_uni_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.highdeg = 4 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS graduate_deg_uni_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.highdeg = 4 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS graduate_deg_uni_cnt_10km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 25 AND p.highdeg = 4 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS graduate_deg_uni_cnt_25km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 50 AND p.highdeg = 4 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS graduate_deg_uni_cnt_50km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 1 AND p.highdeg = 3 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS bachelors_deg_uni_cnt_1km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.highdeg = 3 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS bachelors_deg_uni_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.highdeg = 3 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS bachelors_deg_uni_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.highdeg = 3 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS bachelors_deg_uni_cnt_10km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 25 AND p.highdeg = 3 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS bachelors_deg_uni_cnt_25km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 50 AND p.highdeg = 3 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS bachelors_deg_uni_cnt_50km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 1 AND p.highdeg <= 2 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS other_deg_uni_cnt_1km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.highdeg <= 2 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS other_deg_uni_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.highdeg <= 2 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS other_deg_uni_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.highdeg <= 2 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS other_deg_uni_cnt_10km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 25 AND p.highdeg <= 2 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS other_deg_uni_cnt_25km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 50 AND p.highdeg <= 2 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS other_deg_uni_cnt_50km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 1 AND p.college_size = 'small' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS small_college_cnt_1km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.college_size = 'small' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS small_college_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.college_size = 'small' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS small_college_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.college_size = 'small' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS small_college_cnt_10km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 1 AND p.college_size = 'medium' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS medium_college_cnt_1km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.college_size = 'medium' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS medium_college_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.college_size = 'medium' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS medium_college_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.college_size = 'medium' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS medium_college_cnt_10km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 1 AND p.college_size = 'large' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS large_college_cnt_1km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.college_size = 'large' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS large_college_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.college_size = 'large' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS large_college_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.college_size = 'large' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS large_college_cnt_10km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 1 AND p.college_setting = 'residential' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS residental_college_cnt_1km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.college_setting = 'residential' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS residental_college_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.college_setting = 'residential' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS residental_college_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.college_setting = 'residential' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS residental_college_cnt_10km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 1 THEN p.cost END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_cost_1km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 2 THEN p.cost END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_cost_2km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 5 THEN p.cost END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_cost_5km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 10 THEN p.cost END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_cost_10km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 50 THEN p.cost END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_cost_50km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 1 THEN p.completion END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_completion_rate_1km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 2 THEN p.completion END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_completion_rate_2km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 5 THEN p.completion END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_completion_rate_5km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 10 THEN p.completion END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_completion_rate_10km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 50 THEN p.completion END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_completion_rate_50km
FROM b LEFT JOIN p p ON p.building_id = b.building_id
GROUP BY b.building_id
), hos AS (
    WITH b AS (SELECT id AS building_id, latitude, longitude FROM buildings), s AS (
    SELECT latitude, longitude, beds,
           CASE WHEN type = 'GENERAL ACUTE CARE' THEN 1 ELSE 0 END AS gac,
           CASE WHEN owner LIKE '%GOVERNMENT%' THEN 1 ELSE 0 END AS gov
    FROM hospitals WHERE status = 'OPEN'
), p_raw AS (
    SELECT b.building_id, s.beds, s.gac, s.gov,
           sin(radians(s.latitude - b.latitude) / 2) AS sa,
           sin(radians(s.longitude - b.longitude) / 2) AS so,
           cos(radians(b.latitude)) * cos(radians(s.latitude)) AS cc
    FROM b, s WHERE TRUE
), p AS (
    SELECT *, CAST(round(TRY_CAST(12742.0 * asin(sqrt(CASE WHEN sa * sa + cc * so * so > 1 THEN 1.0 ELSE sa * sa + cc * so * so END)) AS DECIMAL(38,9)), 2) AS DOUBLE) AS d
    FROM p_raw
)
    SELECT b.building_id, min(p.d) AS closest_hospital_km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS hospital_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS hospital_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS hospital_cnt_10km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 50 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS hospital_cnt_50km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.gac = 1 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS general_acute_care_hospital_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.gac = 1 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS general_acute_care_hospital_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.gac = 1 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS general_acute_care_hospital_cnt_10km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.gov = 1 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS government_hospital_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.gov = 1 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS government_hospital_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.gov = 1 THEN 1 ELSE 0 END), 0) END AS BIGINT) AS government_hospital_cnt_10km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 2 AND p.beds > 0 THEN p.beds END) AS DECIMAL(38,9)), 0) AS DOUBLE) AS hospital_avg_beds_2km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 5 AND p.beds > 0 THEN p.beds END) AS DECIMAL(38,9)), 0) AS DOUBLE) AS hospital_avg_beds_5km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 10 AND p.beds > 0 THEN p.beds END) AS DECIMAL(38,9)), 0) AS DOUBLE) AS hospital_avg_beds_10km
FROM b LEFT JOIN p p ON p.building_id = b.building_id
GROUP BY b.building_id
), pol AS (
    WITH b AS (SELECT id AS building_id, latitude, longitude FROM buildings), s AS (SELECT latitude, longitude FROM police_stations WHERE status = 'OPEN'), p_raw AS (
    SELECT b.building_id, s.latitude AS slat,
           sin(radians(s.latitude - b.latitude) / 2) AS sa,
           sin(radians(s.longitude - b.longitude) / 2) AS so,
           cos(radians(b.latitude)) * cos(radians(s.latitude)) AS cc
    FROM b, s WHERE TRUE
), p AS (
    SELECT *, CAST(round(TRY_CAST(12742.0 * asin(sqrt(CASE WHEN sa * sa + cc * so * so > 1 THEN 1.0 ELSE sa * sa + cc * so * so END)) AS DECIMAL(38,9)), 2) AS DOUBLE) AS d
    FROM p_raw
)
    SELECT b.building_id, min(p.d) AS closest_law_enforcement_km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS law_enforcement_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS law_enforcement_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND TRUE THEN 1 ELSE 0 END), 0) END AS BIGINT) AS law_enforcement_cnt_10km
FROM b LEFT JOIN p p ON p.building_id = b.building_id
GROUP BY b.building_id
), sch AS (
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
    SELECT b.building_id, min(CASE WHEN p.sector = 'PRIVATE' THEN p.d END) AS closest_private_school_km, min(CASE WHEN p.sector = 'PUBLIC' THEN p.d END) AS closest_public_school_km, min(CASE WHEN p.elem THEN p.d END) AS closest_private_elem_school_km, min(CASE WHEN p.elem THEN p.d END) AS closest_public_elem_school_km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.sector = 'PRIVATE' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS private_school_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.sector = 'PRIVATE' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS private_school_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.sector = 'PRIVATE' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS private_school_cnt_10km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 2 AND p.sector = 'PUBLIC' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS public_school_cnt_2km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 5 AND p.sector = 'PUBLIC' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS public_school_cnt_5km, CAST(CASE WHEN (SELECT count(*) FROM s) > 0 THEN coalesce(sum(CASE WHEN p.d <= 10 AND p.sector = 'PUBLIC' THEN 1 ELSE 0 END), 0) END AS BIGINT) AS public_school_cnt_10km
FROM b LEFT JOIN p p ON p.building_id = b.building_id
GROUP BY b.building_id
),
zf AS (SELECT CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS zip_num, msa_code, cbsa_code FROM zip_facts),
top_area AS (SELECT zip_num, max(cbsa_code) AS cbsa_code FROM zf WHERE zip_num IS NOT NULL GROUP BY zip_num),
main_metro AS (
    SELECT t.zip_num, max(zf.msa_code) AS msa_code FROM top_area t
    JOIN zf ON zf.zip_num = t.zip_num AND zf.cbsa_code = t.cbsa_code GROUP BY t.zip_num
),
unemp AS (
    SELECT area_code AS msa_code, CAST(round(TRY_CAST(avg(value) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_unemployment_rate_1y
    FROM metro_stats WHERE measure = 'unemployment_rate' AND ((year = 2019 AND month BETWEEN 6 AND 12) OR (year = 2020 AND month BETWEEN 1 AND 5)) GROUP BY area_code
),
rent AS (
    SELECT area_code AS msa_code, avg(value) AS median_gross_rent_one_bedroom
    FROM metro_stats WHERE measure = 'median_gross_rent_one_bedroom' AND year = 2019 GROUP BY area_code
),
inc AS (
    SELECT area_code AS cbsa_code, max(value) AS per_capita_income
    FROM metro_stats WHERE measure = 'per_capita_income' AND year = 2019 GROUP BY area_code HAVING count(*) = 1
),
zd AS (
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
),
r AS (
    SELECT d.*, a.id AS application_id, a.applicant_annual_income_stated, a.applicant_annual_income_actual,
           a.applicant_age, a.credit_score, a.applicant_employment, c.claim_id
    FROM deals d
    JOIN buildings bb ON bb.id = d.building_id
    JOIN applications a ON a.deal_source_id = d.source_id
    LEFT JOIN claims c ON c.deal_source_id = d.source_id
), cnt AS (
    SELECT building_id, CAST(count(DISTINCT source_id) AS BIGINT) AS cnt_deals,
           CAST(count(DISTINCT CASE WHEN claim_id IS NOT NULL THEN source_id END) AS BIGINT) AS cnt_default_deals,
           CAST(count(DISTINCT CASE WHEN deal_status = 'deal-closed' THEN source_id END) AS BIGINT) AS cnt_closed_deals,
           CAST(count(us_citizen_deal) AS BIGINT) AS us_citizen_deals_cnt,
           min(deal_creation_date) AS min_deal_created
    FROM r GROUP BY building_id
),
means AS (
    SELECT building_id, avg(gross_monthly_rent) AS g, avg(CASE WHEN months_covered > 0 THEN months_covered END) AS mc,
           avg(landlord_security_deposit) AS dep, avg(cotenants_for_allocation) AS cot,
           avg(claims_paid / nullif(gross_monthly_rent, 0)) AS cpr,
           avg(applicant_annual_income_stated) AS ist, avg(applicant_annual_income_actual) AS iac,
           avg(applicant_age) AS age, avg(credit_score) AS cs,
           CAST(sum(CASE WHEN lower(applicant_employment) = 'student' THEN 1 ELSE 0 END) AS DOUBLE) / count(DISTINCT application_id) AS stu,
           CAST(sum(CASE WHEN contains(lower(applicant_employment), 'employed') THEN 1 ELSE 0 END) AS DOUBLE) / count(DISTINCT application_id) AS emp,
           CAST(sum(CASE WHEN contains(lower(applicant_employment), 'self') THEN 1 ELSE 0 END) AS DOUBLE) / count(DISTINCT application_id) AS slf
    FROM r GROUP BY building_id
),
t AS (SELECT building_id, CAST(round(TRY_CAST((12 * (year(CAST(c.min_deal_created AS DATE)) - year(DATE '2022-07-01')) + (month(CAST(c.min_deal_created AS DATE)) - month(DATE '2022-07-01')) + CASE WHEN day(CAST(c.min_deal_created AS DATE)) = day(DATE '2022-07-01') OR (CAST(c.min_deal_created AS DATE) = last_day(CAST(c.min_deal_created AS DATE)) AND DATE '2022-07-01' = last_day(DATE '2022-07-01')) THEN 0 ELSE (day(CAST(c.min_deal_created AS DATE)) - day(DATE '2022-07-01')) / 31.0 END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS months_active FROM cnt c),
ft AS (
    SELECT prof.vendor_id, prof.buildingid, prof.property_pricingtier, prof.property_pricingtier_num,
           prof.inferred_building_class, prof.inferred_building_class_num, prof.state, prof.building_age, prof.units,
           prof.webpage_available, prof.enrollment_status, prof.territory, prof.building_activation_date,
           col.closest_college_km, col.college_cnt_2km, col.college_cnt_10km, col.college_cnt_25km, col.college_cnt_50km, col.graduate_deg_uni_cnt_2km, col.graduate_deg_uni_cnt_10km, col.graduate_deg_uni_cnt_25km, col.graduate_deg_uni_cnt_50km, col.bachelors_deg_uni_cnt_2km, col.bachelors_deg_uni_cnt_10km, col.bachelors_deg_uni_cnt_25km, col.bachelors_deg_uni_cnt_50km, col.small_college_cnt_10km, col.medium_college_cnt_10km, col.large_college_cnt_10km, col.avg_college_cost_2km, col.avg_college_cost_5km, col.avg_college_cost_10km, col.avg_college_cost_50km, col.avg_college_completion_rate_5km, col.avg_college_completion_rate_10km, col.avg_college_completion_rate_50km,
           u.avg_unemployment_rate_1y, rn.median_gross_rent_one_bedroom, i.per_capita_income,
           zd.median_household_income, zd.median_family_income,
           hos.* EXCLUDE (building_id), pol.* EXCLUDE (building_id), sch.* EXCLUDE (building_id),
           zd.median_age, zd.population_density,
           CAST(round(TRY_CAST(zd.population / nullif(w.public_school_cnt, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS population_per_public_school,
           CAST(round(TRY_CAST(zd.population / nullif(w.private_school_cnt, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS population_per_private_school,
           CAST(round(TRY_CAST(zd.population / nullif(w.hospital_cnt, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS population_per_hospital,
           CAST(round(TRY_CAST(zd.population / nullif(w.college_cnt, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS population_per_college,
           CAST(round(TRY_CAST(zd.population / nullif(w.law_enforcement_cnt, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS population_per_law_enforcement,
           c.cnt_deals, c.cnt_default_deals, c.cnt_closed_deals, c.us_citizen_deals_cnt, c.min_deal_created,
           t.months_active,
           CAST(round(TRY_CAST(CAST(c.cnt_closed_deals AS DOUBLE) / nullif(c.cnt_deals, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS closed_deal_ratio,
           CAST(round(TRY_CAST(c.cnt_deals / nullif(CAST(prof.units AS DOUBLE) * t.months_active, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS cnt_deals_norm, CAST(round(TRY_CAST(c.cnt_default_deals / nullif(CAST(prof.units AS DOUBLE) * t.months_active, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS cnt_defaulted_deals_norm,
           CAST(round(TRY_CAST(c.cnt_closed_deals / nullif(CAST(prof.units AS DOUBLE) * t.months_active, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS cnt_closed_deals_norm,
           CAST(round(TRY_CAST(c.us_citizen_deals_cnt / nullif(CAST(prof.units AS DOUBLE) * t.months_active, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS us_citizen_deals_cnt_norm,
           CAST(round(TRY_CAST(m.g AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_gross_monthly_rent, CAST(round(TRY_CAST(m.mc AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_months_covered,
           CAST(round(TRY_CAST(m.dep AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_landlord_security_deposit, CAST(round(TRY_CAST(m.cot AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_cotenants_for_allocation,
           CAST(round(TRY_CAST(m.cpr AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_claims_paid_ratio, CAST(round(TRY_CAST(m.ist AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_applicant_annual_income_stated,
           CAST(round(TRY_CAST(m.iac AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_applicant_annual_income_actual, CAST(round(TRY_CAST(m.age AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_applicant_age,
           CAST(round(TRY_CAST(m.cs AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_credit_score,
           CAST(round(TRY_CAST(m.g / nullif(m.iac, 0) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_rent_over_income_actual,
           CAST(round(TRY_CAST(m.g / nullif(m.ist, 0) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_rent_over_income_stated,
           CAST(round(TRY_CAST(m.stu AS DECIMAL(38,9)), 2) AS DOUBLE) AS student_ratio, CAST(round(TRY_CAST(m.emp AS DECIMAL(38,9)), 2) AS DOUBLE) AS employed_ratio,
           CAST(round(TRY_CAST(m.slf AS DECIMAL(38,9)), 2) AS DOUBLE) AS self_employed_ratio,
           prof.walk_score, prof.transit_score, prof.bike_score
    FROM prof
    LEFT JOIN col ON col.building_id = prof.id
    LEFT JOIN hos ON hos.building_id = prof.id
    LEFT JOIN pol ON pol.building_id = prof.id
    LEFT JOIN sch ON sch.building_id = prof.id
    LEFT JOIN main_metro mm ON mm.zip_num = prof.zip_num
    LEFT JOIN unemp u ON u.msa_code = mm.msa_code
    LEFT JOIN rent rn ON rn.msa_code = mm.msa_code
    LEFT JOIN top_area ta ON ta.zip_num = prof.zip_num
    LEFT JOIN inc i ON i.cbsa_code = ta.cbsa_code
    LEFT JOIN zd ON zd.zip_num = prof.zip_num
    LEFT JOIN wide w ON w.zip = prof.zip_num
    LEFT JOIN cnt c ON c.building_id = prof.id
    LEFT JOIN t ON t.building_id = prof.id
    LEFT JOIN means m ON m.building_id = prof.id
)
SELECT vendor_id, buildingid, property_pricingtier, property_pricingtier_num, inferred_building_class, inferred_building_class_num, state, building_age, units, webpage_available, enrollment_status, territory, building_activation_date, closest_college_km, college_cnt_2km, college_cnt_10km, college_cnt_25km, college_cnt_50km, graduate_deg_uni_cnt_2km, graduate_deg_uni_cnt_10km, graduate_deg_uni_cnt_25km, graduate_deg_uni_cnt_50km, bachelors_deg_uni_cnt_2km, bachelors_deg_uni_cnt_10km, bachelors_deg_uni_cnt_25km, bachelors_deg_uni_cnt_50km, small_college_cnt_10km, medium_college_cnt_10km, large_college_cnt_10km, avg_college_cost_2km, avg_college_cost_5km, avg_college_cost_10km, avg_college_cost_50km, avg_college_completion_rate_5km, avg_college_completion_rate_10km, avg_college_completion_rate_50km, avg_unemployment_rate_1y, median_gross_rent_one_bedroom, per_capita_income, median_household_income, median_family_income, closest_hospital_km, hospital_cnt_2km, hospital_cnt_5km, hospital_cnt_10km, hospital_cnt_50km, general_acute_care_hospital_cnt_2km, general_acute_care_hospital_cnt_5km, general_acute_care_hospital_cnt_10km, government_hospital_cnt_2km, government_hospital_cnt_5km, government_hospital_cnt_10km, hospital_avg_beds_2km, hospital_avg_beds_5km, hospital_avg_beds_10km, closest_law_enforcement_km, law_enforcement_cnt_2km, law_enforcement_cnt_5km, law_enforcement_cnt_10km, closest_private_school_km, closest_public_school_km, closest_private_elem_school_km, closest_public_elem_school_km, private_school_cnt_2km, private_school_cnt_5km, private_school_cnt_10km, public_school_cnt_2km, public_school_cnt_5km, public_school_cnt_10km, median_age, population_density, population_per_public_school, population_per_private_school, population_per_hospital, population_per_college, population_per_law_enforcement, cnt_deals, cnt_default_deals, cnt_closed_deals, us_citizen_deals_cnt, min_deal_created, months_active, closed_deal_ratio, cnt_deals_norm, cnt_defaulted_deals_norm, cnt_closed_deals_norm, us_citizen_deals_cnt_norm, avg_gross_monthly_rent, avg_months_covered, avg_landlord_security_deposit, avg_cotenants_for_allocation, avg_claims_paid_ratio, avg_applicant_annual_income_stated, avg_applicant_annual_income_actual, avg_applicant_age, avg_credit_score, avg_rent_over_income_actual, avg_rent_over_income_stated, student_ratio, employed_ratio, self_employed_ratio, walk_score, transit_score, bike_score FROM ft
