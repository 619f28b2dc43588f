-- Per building with vendor rows: rows, records, NULL-time records, records tied
-- at the winning rank (NULL time first, then latest time) and distinct classes.
WITH rec AS (
    SELECT building_source_id, vendor_id, count(*) AS n, max(last_date_updated) AS t, max(building_class) AS cls
    FROM vendor_matches GROUP BY building_source_id, vendor_id
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY building_source_id ORDER BY t DESC NULLS FIRST) AS rk FROM rec
)
SELECT building_source_id,
       CAST(sum(n) AS BIGINT) AS vendor_rows,
       CAST(count(*) AS BIGINT) AS vendor_records,
       CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS null_time_records,
       CAST(count(*) FILTER (WHERE rk = 1) AS BIGINT) AS records_at_top,
       count(*) FILTER (WHERE rk = 1) > 1 AS tie_broken,
       CAST(count(DISTINCT cls) AS BIGINT) AS distinct_classes
FROM ranked GROUP BY building_source_id
