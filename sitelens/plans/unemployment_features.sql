-- Mean unemployment per metro over June 2019 to May 2020, 2 places.
SELECT area_code AS msa_code, CAST(round(TRY_CAST(avg(value) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_unemployment_rate_1y
FROM metro_stats
WHERE measure = 'unemployment_rate' AND ((year = 2019 AND month BETWEEN 6 AND 12) OR (year = 2020 AND month BETWEEN 1 AND 5))
GROUP BY area_code
