-- Fourteen features over open hospitals per building, all pairs.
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
