-- ZIP income text parsed to whole numbers.
SELECT zip, cbsa_code,
       CASE WHEN regexp_matches(regexp_replace(median_household_income, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(median_household_income, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS median_household_income,
       CASE WHEN regexp_matches(regexp_replace(median_family_income, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(median_family_income, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)), 0) AS BIGINT) END AS median_family_income
FROM zip_facts
