-- Means of deal values per building over deal x applicant x claim rows.
WITH r AS (
    SELECT d.*, a.id AS application_id, a.applicant_annual_income_stated, a.applicant_annual_income_actual,
           a.applicant_age, a.credit_score, a.applicant_employment, c.claim_id
    FROM deals d
    JOIN buildings bb ON bb.id = d.building_id
    JOIN applications a ON a.deal_source_id = d.source_id
    LEFT JOIN claims c ON c.deal_source_id = d.source_id
)
SELECT building_id, avg(monthly_rent) AS avg_monthly_rent, avg(gross_monthly_rent) AS avg_gross_monthly_rent,
       avg(CASE WHEN months_covered > 0 THEN months_covered END) AS avg_months_covered,
       avg(landlord_security_deposit) AS avg_landlord_security_deposit,
       avg(cotenants_for_allocation) AS avg_cotenants_for_allocation,
       avg(claims_paid / nullif(gross_monthly_rent, 0)) AS avg_claims_paid_ratio
FROM r GROUP BY building_id
