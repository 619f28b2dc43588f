-- Deal counts and first deal date per building over deal x applicant x claim rows.
WITH r AS (
    SELECT d.*, a.id AS application_id, a.applicant_annual_income_stated, a.applicant_annual_income_actual,
           a.applicant_age, a.credit_score, a.applicant_employment, c.claim_id
    FROM deals d
    JOIN buildings bb ON bb.id = d.building_id
    JOIN applications a ON a.deal_source_id = d.source_id
    LEFT JOIN claims c ON c.deal_source_id = d.source_id
), cnt AS (
    SELECT building_id, CAST(count(DISTINCT source_id) AS BIGINT) AS cnt_deals,
           CAST(count(DISTINCT CASE WHEN claim_id IS NOT NULL THEN source_id END) AS BIGINT) AS cnt_default_deals,
           CAST(count(DISTINCT CASE WHEN deal_status = 'deal-closed' THEN source_id END) AS BIGINT) AS cnt_closed_deals,
           CAST(count(us_citizen_deal) AS BIGINT) AS us_citizen_deals_cnt,
           min(deal_creation_date) AS min_deal_created
    FROM r GROUP BY building_id
)
SELECT * FROM cnt
