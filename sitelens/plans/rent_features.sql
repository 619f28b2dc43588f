-- Gross-rent medians averaged over rent areas per metro and year.
SELECT area_code AS msa_code, year,
       avg(CASE WHEN measure = 'median_gross_rent_all_bedrooms' THEN value END) AS median_gross_rent_all_bedrooms,
       avg(CASE WHEN measure = 'median_gross_rent_no_bedrooms' THEN value END) AS median_gross_rent_no_bedrooms,
       avg(CASE WHEN measure = 'median_gross_rent_one_bedroom' THEN value END) AS median_gross_rent_one_bedroom
FROM metro_stats
WHERE measure IN ('median_gross_rent_all_bedrooms', 'median_gross_rent_no_bedrooms', 'median_gross_rent_one_bedroom')
GROUP BY area_code, year
