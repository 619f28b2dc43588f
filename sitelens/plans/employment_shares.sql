-- Student, employed and self-employed shares per building, by text pattern.
WITH r AS (
    SELECT d.*, a.id AS application_id, a.applicant_annual_income_stated, a.applicant_annual_income_actual,
           a.applicant_age, a.credit_score, a.applicant_employment, c.claim_id
    FROM deals d
    JOIN buildings bb ON bb.id = d.building_id
    JOIN applications a ON a.deal_source_id = d.source_id
    LEFT JOIN claims c ON c.deal_source_id = d.source_id
)
SELECT building_id,
       CAST(sum(CASE WHEN lower(applicant_employment) = 'student' THEN 1 ELSE 0 END) AS DOUBLE) / count(DISTINCT application_id) AS student_ratio,
       CAST(sum(CASE WHEN contains(lower(applicant_employment), 'employed') THEN 1 ELSE 0 END) AS DOUBLE) / count(DISTINCT application_id) AS employed_ratio,
       CAST(sum(CASE WHEN contains(lower(applicant_employment), 'self') THEN 1 ELSE 0 END) AS DOUBLE) / count(DISTINCT application_id) AS self_employed_ratio
FROM r GROUP BY building_id
