-- Monthly unemployment rows from June 2019 to May 2020.
SELECT area_code, year, month, value
FROM metro_stats
WHERE measure = 'unemployment_rate' AND ((year = 2019 AND month BETWEEN 6 AND 12) OR (year = 2020 AND month BETWEEN 1 AND 5))
