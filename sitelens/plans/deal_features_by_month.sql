-- Deal counts, closed share and two means per building and month of deal
-- creation, over the deal x applicant x claim rows of known buildings.
WITH r AS (
    SELECT d.*, a.id AS application_id, a.applicant_annual_income_actual, c.claim_id
    FROM deals d
    JOIN buildings bb ON bb.id = d.building_id
    JOIN applications a ON a.deal_source_id = d.source_id
    LEFT JOIN claims c ON c.deal_source_id = d.source_id
), m AS (
    SELECT building_id, CAST(date_trunc('month', CAST(deal_creation_date AS DATE)) AS DATE) AS deal_month,
           CAST(count(DISTINCT source_id) AS BIGINT) AS cnt_deals,
           CAST(count(DISTINCT CASE WHEN claim_id IS NOT NULL THEN source_id END) AS BIGINT) AS cnt_default_deals,
           CAST(count(DISTINCT CASE WHEN deal_status = 'deal-closed' THEN source_id END) AS BIGINT) AS cnt_closed_deals,
           avg(gross_monthly_rent) AS avg_gross_monthly_rent,
           avg(applicant_annual_income_actual) AS avg_applicant_annual_income_actual
    FROM r GROUP BY 1, 2
)
SELECT building_id, deal_month, cnt_deals, cnt_default_deals, cnt_closed_deals,
       CAST(round(TRY_CAST(CAST(cnt_closed_deals AS DOUBLE) / nullif(cnt_deals, 0) AS DECIMAL(38,9)), 2) AS DOUBLE)
           AS closed_deal_ratio,
       avg_gross_monthly_rent, avg_applicant_annual_income_actual
FROM m
