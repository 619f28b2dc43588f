-- Per landlord: owned and sampled buildings, deals with an applicant on known
-- buildings, deals with a claim, claims paid summed once per deal, default rate.
WITH r AS (
    SELECT d.source_id, d.building_id, d.claims_paid, c.claim_id
    FROM deals d
    JOIN buildings bb ON bb.id = d.building_id
    JOIN applications a ON a.deal_source_id = d.source_id
    LEFT JOIN claims c ON c.deal_source_id = d.source_id
), per_deal AS (
    SELECT source_id, building_id, max(claims_paid) AS claims_paid, bool_or(claim_id IS NOT NULL) AS defaulted
    FROM r GROUP BY source_id, building_id
), per_building AS (
    SELECT b.id, b.landlord_source_id,
           b.source_id IN (SELECT building_source_id FROM vendor_matches) AS sampled,
           (SELECT count(*) FROM per_deal p WHERE p.building_id = b.id) AS deals,
           (SELECT count(*) FROM per_deal p WHERE p.building_id = b.id AND p.defaulted) AS defaulted_deals,
           (SELECT sum(p.claims_paid) FROM per_deal p WHERE p.building_id = b.id) AS claims_paid
    FROM buildings b
), per_landlord AS (
    SELECT landlord_source_id, count(*) AS owned_buildings, count(*) FILTER (WHERE sampled) AS sampled_buildings,
           sum(deals) AS deals, sum(defaulted_deals) AS defaulted_deals, sum(claims_paid) AS claims_paid
    FROM per_building GROUP BY landlord_source_id
)
SELECT l.source_id AS landlord_source_id,
       CAST(coalesce(p.owned_buildings, 0) AS BIGINT) AS owned_buildings,
       CAST(coalesce(p.sampled_buildings, 0) AS BIGINT) AS sampled_buildings,
       CAST(coalesce(p.deals, 0) AS BIGINT) AS deals,
       CAST(coalesce(p.defaulted_deals, 0) AS BIGINT) AS defaulted_deals,
       p.claims_paid,
       CAST(coalesce(p.defaulted_deals, 0) AS DOUBLE) / nullif(coalesce(p.deals, 0), 0) AS default_rate
FROM landlords l LEFT JOIN per_landlord p ON p.landlord_source_id = l.source_id
