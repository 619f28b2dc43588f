-- Size and setting labels, yearly cost with fallback, completion rate for every college.
SELECT unitid, CASE WHEN ccsizset IN (1,2,6,7,8,9,10,11) THEN 'small' WHEN ccsizset IN (3,12,13,14) THEN 'medium' WHEN ccsizset IN (4,5,15,16,17) THEN 'large' END AS college_size, CASE WHEN ccsizset IN (6,9,12,15) THEN 'nonresidential' WHEN ccsizset IN (7,10,13,16) THEN 'residential' WHEN ccsizset IN (8,11,14,17) THEN 'highly residential' END AS college_setting,
       coalesce(costt4_a, costt4_p) AS avg_cost_1year, c150_4 AS completion_rate
FROM colleges
