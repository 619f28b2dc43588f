-- Metro unemployment, 2019 one-bedroom rent and core-area income per building and metro.
WITH b AS (SELECT id AS building_id, CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS zip_num FROM buildings),
zf AS (SELECT CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS zip_num, msa_code, cbsa_code FROM zip_facts),
metros AS (SELECT DISTINCT zip_num, msa_code FROM zf WHERE zip_num IS NOT NULL),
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
xwalk AS (SELECT zip_num, max(cbsa_code) AS cbsa_code FROM zf WHERE zip_num IS NOT NULL GROUP BY zip_num)
SELECT b.building_id, m.msa_code, u.avg_unemployment_rate_1y, r.median_gross_rent_one_bedroom, i.per_capita_income
FROM b
LEFT JOIN metros m ON m.zip_num = b.zip_num
LEFT JOIN unemp u ON u.msa_code = m.msa_code
LEFT JOIN rent r ON r.msa_code = m.msa_code
LEFT JOIN xwalk x ON x.zip_num = b.zip_num
LEFT JOIN inc i ON i.cbsa_code = x.cbsa_code
