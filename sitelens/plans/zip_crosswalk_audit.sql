-- Rows, distinct ZIPs and ZIPs with several core areas in the ZIP facts.
WITH per_zip AS (SELECT zip, count(*) AS n, count(DISTINCT cbsa_code) AS areas FROM zip_facts GROUP BY zip)
SELECT CAST(sum(n) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_zips,
       CAST(sum(CASE WHEN areas >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS multi_area_zips,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
FROM per_zip
