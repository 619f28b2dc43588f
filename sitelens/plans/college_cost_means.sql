-- Mean cost and completion rate of operating colleges within each radius.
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
SELECT b.building_id, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 1 THEN p.cost END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_cost_1km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 2 THEN p.cost END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_cost_2km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 5 THEN p.cost END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_cost_5km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 10 THEN p.cost END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_cost_10km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 50 THEN p.cost END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_cost_50km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 1 THEN p.completion END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_completion_rate_1km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 2 THEN p.completion END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_completion_rate_2km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 5 THEN p.completion END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_completion_rate_5km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 10 THEN p.completion END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_completion_rate_10km, CAST(round(TRY_CAST(avg(CASE WHEN p.d <= 50 THEN p.completion END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_college_completion_rate_50km
FROM b LEFT JOIN p p ON p.building_id = b.building_id
GROUP BY b.building_id
