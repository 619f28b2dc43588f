-- Per building id of the deals table: deals, deals with an applicant, expanded
-- deal x applicant x claim rows, and their shares of all deals and rows.
WITH r AS (
    SELECT d.building_id, d.source_id
    FROM deals d
    JOIN applications a ON a.deal_source_id = d.source_id
    LEFT JOIN claims c ON c.deal_source_id = d.source_id
), fan AS (
    SELECT building_id, CAST(count(*) AS BIGINT) AS fanout_rows,
           CAST(count(DISTINCT source_id) AS BIGINT) AS deals_with_applicants
    FROM r GROUP BY building_id
), per AS (
    SELECT d.building_id, CAST(count(*) AS BIGINT) AS deals
    FROM deals d GROUP BY d.building_id
)
SELECT p.building_id,
       p.building_id IN (SELECT id FROM buildings) AS known_building,
       p.deals,
       CAST(coalesce(f.deals_with_applicants, 0) AS BIGINT) AS deals_with_applicants,
       CAST(coalesce(f.fanout_rows, 0) AS BIGINT) AS fanout_rows,
       p.deals / (SELECT count(*) FROM deals) AS share_of_deals,
       coalesce(f.fanout_rows, 0) / nullif((SELECT count(*) FROM r), 0) AS share_of_fanout_rows
FROM per p LEFT JOIN fan f ON f.building_id = p.building_id
