-- Metro-years whose one-bedroom rent comes from two or more rows.
SELECT area_code AS msa_code, year, CAST(count(*) AS BIGINT) AS area_rows,
       CAST(count(DISTINCT rent_area) AS BIGINT) AS distinct_areas
FROM metro_stats
WHERE measure = 'median_gross_rent_one_bedroom'
GROUP BY area_code, year HAVING count(*) >= 2
