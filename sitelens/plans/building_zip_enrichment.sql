-- ZIP incomes, median age, population and density per building.
WITH zd AS (
    SELECT zip_num, max(mhi) AS median_household_income, max(mfi) AS median_family_income,
           max(median_age) AS median_age, max(population) AS population,
           max(population_density) AS population_density
    FROM (SELECT CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS zip_num, CASE WHEN regexp_matches(regexp_replace(median_household_income, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(median_household_income, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS mhi,
                 CASE WHEN regexp_matches(regexp_replace(median_family_income, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(median_family_income, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS mfi, median_age, population, population_density
          FROM zip_facts) z
    WHERE zip_num IS NOT NULL GROUP BY zip_num
)
SELECT b.id AS building_id, zd.median_household_income, zd.median_family_income, zd.median_age,
       zd.population, zd.population_density
FROM buildings b LEFT JOIN zd ON zd.zip_num = CASE WHEN regexp_matches(regexp_replace(b.zip, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(b.zip, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END
