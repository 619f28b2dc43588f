-- Mean rent over mean actual and stated income per building, whole numbers.
WITH r AS (
    SELECT d.*, a.id AS application_id, a.applicant_annual_income_stated, a.applicant_annual_income_actual,
           a.applicant_age, a.credit_score, a.applicant_employment, c.claim_id
    FROM deals d
    JOIN buildings bb ON bb.id = d.building_id
    JOIN applications a ON a.deal_source_id = d.source_id
    LEFT JOIN claims c ON c.deal_source_id = d.source_id
), m AS (
    SELECT building_id, avg(gross_monthly_rent) AS g, avg(applicant_annual_income_actual) AS a,
           avg(applicant_annual_income_stated) AS s
    FROM r GROUP BY building_id
)
SELECT building_id, CAST(round(TRY_CAST(g / nullif(a, 0) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_rent_over_income_actual,
       CAST(round(TRY_CAST(g / nullif(s, 0) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_rent_over_income_stated
FROM m
