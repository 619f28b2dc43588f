-- Core areas with several 2019 per-capita income rows.
SELECT area_code AS cbsa_code, CAST(count(*) AS BIGINT) AS row_count, min(value) AS min_value, max(value) AS max_value
FROM metro_stats
WHERE measure = 'per_capita_income' AND year = 2019
GROUP BY area_code HAVING count(*) >= 2
