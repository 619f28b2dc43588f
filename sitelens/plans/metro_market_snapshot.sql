-- Per metro: ZIP count, mean feature-year unemployment, mean 2019 one-bedroom rent.
WITH m AS (SELECT msa_code, CAST(count(DISTINCT zip) AS BIGINT) AS zip_count FROM zip_facts GROUP BY msa_code),
unemp AS (
    SELECT area_code, CAST(round(TRY_CAST(avg(value) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_unemployment_rate_1y
    FROM metro_stats WHERE measure = 'unemployment_rate' AND ((year = 2019 AND month BETWEEN 6 AND 12) OR (year = 2020 AND month BETWEEN 1 AND 5)) GROUP BY area_code
),
rent AS (
    SELECT area_code, avg(value) AS median_gross_rent_one_bedroom
    FROM metro_stats WHERE measure = 'median_gross_rent_one_bedroom' AND year = 2019 GROUP BY area_code
)
SELECT m.msa_code, m.zip_count, u.avg_unemployment_rate_1y, r.median_gross_rent_one_bedroom
FROM m LEFT JOIN unemp u ON u.area_code = m.msa_code LEFT JOIN rent r ON r.area_code = m.msa_code
