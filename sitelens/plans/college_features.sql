-- All 52 college features per building, all pairs.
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
