-- Claimed share and amount per month of deal creation, every age looked up in all claims.
WITH d AS (
    SELECT source_id, CAST(date_trunc('month', deal_creation_date) AS DATE) AS vintage
    FROM deals WHERE deal_creation_date IS NOT NULL
), c AS (
    SELECT d.vintage, d.source_id, claim_amount,
           CAST(date_diff('month', d.vintage, CAST(claim_date AS DATE)) AS INT) AS age_months
    FROM claims JOIN d ON d.source_id = deal_source_id
), ages AS (
    SELECT vintage, age_months FROM c UNION SELECT vintage, 0 FROM d
), n AS (
    SELECT vintage, count(*) AS deals FROM d GROUP BY vintage
)
SELECT a.vintage, a.age_months, n.deals, count(DISTINCT c.source_id) AS claimed_deals,
       count(DISTINCT c.source_id) / n.deals AS claimed_share, coalesce(sum(c.claim_amount), 0) AS claim_amount
FROM ages a JOIN n USING (vintage) LEFT JOIN c ON c.vintage = a.vintage AND c.age_months <= a.age_months
GROUP BY a.vintage, a.age_months, n.deals
