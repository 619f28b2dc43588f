-- Months from 2022-07-01 to the first deal (negative) and counts per unit-month.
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
),
t AS (SELECT building_id, CAST(round(TRY_CAST((12 * (year(CAST(c.min_deal_created AS DATE)) - year(DATE '2022-07-01')) + (month(CAST(c.min_deal_created AS DATE)) - month(DATE '2022-07-01')) + CASE WHEN day(CAST(c.min_deal_created AS DATE)) = day(DATE '2022-07-01') OR (CAST(c.min_deal_created AS DATE) = last_day(CAST(c.min_deal_created AS DATE)) AND DATE '2022-07-01' = last_day(DATE '2022-07-01')) THEN 0 ELSE (day(CAST(c.min_deal_created AS DATE)) - day(DATE '2022-07-01')) / 31.0 END) AS DECIMAL(38,9)), 2) AS DOUBLE) AS months_active FROM cnt c)
SELECT c.building_id, t.months_active,
       CAST(round(TRY_CAST(CAST(c.cnt_closed_deals AS DOUBLE) / nullif(c.cnt_deals, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS closed_deal_ratio,
       CAST(round(TRY_CAST(c.cnt_deals / nullif(CAST(bu.units AS DOUBLE) * t.months_active, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS cnt_deals_norm,
       CAST(round(TRY_CAST(c.cnt_default_deals / nullif(CAST(bu.units AS DOUBLE) * t.months_active, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS cnt_defaulted_deals_norm,
       CAST(round(TRY_CAST(c.cnt_closed_deals / nullif(CAST(bu.units AS DOUBLE) * t.months_active, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS cnt_closed_deals_norm,
       CAST(round(TRY_CAST(c.us_citizen_deals_cnt / nullif(CAST(bu.units AS DOUBLE) * t.months_active, 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS us_citizen_deals_cnt_norm
FROM cnt c JOIN t ON t.building_id = c.building_id JOIN buildings bu ON bu.id = c.building_id
