-- The eighteen deal aggregates per sampled building.
WITH latest AS (
    SELECT building_source_id, vendor_id, last_date_updated, pricing_tier, building_class FROM (
        SELECT *, row_number() OVER (PARTITION BY building_source_id
                                     ORDER BY last_date_updated DESC NULLS FIRST, vendor_id ASC) AS rn
        FROM vendor_matches) v
    WHERE rn = 1
), prof AS (
    SELECT b.source_id AS buildingid, b.id FROM latest l JOIN buildings b ON b.source_id = l.building_source_id
), r AS (
    SELECT d.*, a.id AS application_id, a.applicant_annual_income_stated, a.applicant_annual_income_actual,
           a.applicant_age, a.credit_score, a.applicant_employment, c.claim_id
    FROM deals d
    JOIN buildings bb ON bb.id = d.building_id
    JOIN applications a ON a.deal_source_id = d.source_id
    LEFT JOIN claims c ON c.deal_source_id = d.source_id
)
SELECT prof.buildingid,
       CAST(count(DISTINCT r.source_id) AS BIGINT) AS cnt_deals,
       CAST(count(DISTINCT CASE WHEN r.claim_id IS NOT NULL THEN r.source_id END) AS BIGINT) AS cnt_default_deals,
       CAST(count(DISTINCT CASE WHEN r.deal_status = 'deal-closed' THEN r.source_id END) AS BIGINT) AS cnt_closed_deals,
       CAST(count(r.us_citizen_deal) AS BIGINT) AS us_citizen_deals_cnt,
       min(r.deal_creation_date) AS min_deal_created,
       avg(r.monthly_rent) AS avg_monthly_rent, avg(r.gross_monthly_rent) AS avg_gross_monthly_rent,
       avg(CASE WHEN r.months_covered > 0 THEN r.months_covered END) AS avg_months_covered,
       avg(r.landlord_security_deposit) AS avg_landlord_security_deposit,
       avg(r.cotenants_for_allocation) AS avg_cotenants_for_allocation,
       avg(r.claims_paid / nullif(r.gross_monthly_rent, 0)) AS avg_claims_paid_ratio,
       avg(r.applicant_annual_income_stated) AS avg_applicant_annual_income_stated,
       avg(r.applicant_annual_income_actual) AS avg_applicant_annual_income_actual,
       avg(r.applicant_age) AS avg_applicant_age, avg(r.credit_score) AS avg_credit_score,
       CAST(sum(CASE WHEN lower(r.applicant_employment) = 'student' THEN 1 ELSE 0 END) AS DOUBLE) / count(DISTINCT r.application_id) AS student_ratio,
       CAST(sum(CASE WHEN contains(lower(r.applicant_employment), 'employed') THEN 1 ELSE 0 END) AS DOUBLE) / count(DISTINCT r.application_id) AS employed_ratio,
       CAST(sum(CASE WHEN contains(lower(r.applicant_employment), 'self') THEN 1 ELSE 0 END) AS DOUBLE) / count(DISTINCT r.application_id) AS self_employed_ratio
FROM prof JOIN r ON r.building_id = prof.id
GROUP BY prof.buildingid
