-- General-acute-care and government-owner flags per hospital.
SELECT hospital_id, status, beds,
       CAST(CASE WHEN type = 'GENERAL ACUTE CARE' THEN 1 ELSE 0 END AS INTEGER) AS general_acute_care_hospital,
       CAST(CASE WHEN owner LIKE '%GOVERNMENT%' THEN 1 ELSE 0 END AS INTEGER) AS government_hospital
FROM hospitals
