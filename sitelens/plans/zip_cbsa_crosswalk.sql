-- Largest core-area code per ZIP text.
SELECT zip, max(cbsa_code) AS cbsa_code FROM zip_facts GROUP BY zip
