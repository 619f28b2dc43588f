-- 2019 per-capita income of core areas with exactly one 2019 row.
SELECT area_code AS cbsa_code, max(value) AS per_capita_income
FROM metro_stats
WHERE measure = 'per_capita_income' AND year = 2019
GROUP BY area_code
HAVING count(*) = 1
