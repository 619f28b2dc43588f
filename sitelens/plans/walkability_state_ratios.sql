-- Scores as a ratio to the state's exact median, 2 places.
WITH sb AS (
    SELECT source_id, state, units, 2022 - year_built AS building_age,
           CASE WHEN walk_score = -1 THEN NULL ELSE walk_score END AS walk_score,
           CASE WHEN transit_score = -1 THEN NULL ELSE transit_score END AS transit_score,
           CASE WHEN bike_score = -1 THEN NULL ELSE bike_score END AS bike_score
    FROM buildings
), m AS (
    SELECT state, nullif(median(CAST(walk_score AS DOUBLE)), 0) AS mw,
           nullif(median(CAST(transit_score AS DOUBLE)), 0) AS mt, nullif(median(CAST(bike_score AS DOUBLE)), 0) AS mb
    FROM sb WHERE state IS NOT NULL GROUP BY state
)
SELECT sb.source_id, sb.state, CAST(round(TRY_CAST(sb.walk_score / m.mw AS DECIMAL(38,9)), 2) AS DOUBLE) AS ratio_state_median_walk_score,
       CAST(round(TRY_CAST(sb.transit_score / m.mt AS DECIMAL(38,9)), 2) AS DOUBLE) AS ratio_state_median_transit_score,
       CAST(round(TRY_CAST(sb.bike_score / m.mb AS DECIMAL(38,9)), 2) AS DOUBLE) AS ratio_state_median_bike_score
FROM sb LEFT JOIN m ON m.state = sb.state
