-- Final state of the running per-building deal counts.
SELECT building_id, CAST(count(DISTINCT source_id) AS BIGINT) AS cnt_deals,
       CAST(count(DISTINCT CASE WHEN deal_status = 'deal-closed' THEN source_id END) AS BIGINT) AS cnt_closed_deals,
       min(deal_creation_date) AS min_deal_created
FROM deals GROUP BY building_id
