-- Means of applicant values per building over deal x applicant x claim rows.
WITH r AS (
    SELECT d.*, a.id AS application_id, a.applicant_annual_income_stated, a.applicant_annual_income_actual,
           a.applicant_age, a.credit_score, a.applicant_employment, c.claim_id
    FROM deals d
    JOIN buildings bb ON bb.id = d.building_id
    JOIN applications a ON a.deal_source_id = d.source_id
    LEFT JOIN claims c ON c.deal_source_id = d.source_id
)
SELECT building_id, avg(applicant_annual_income_stated) AS avg_applicant_annual_income_stated,
       avg(applicant_annual_income_actual) AS avg_applicant_annual_income_actual,
       avg(applicant_age) AS avg_applicant_age, avg(credit_score) AS avg_credit_score
FROM r GROUP BY building_id
