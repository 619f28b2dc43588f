-- Exact per-state medians; a zero median is NULL.
WITH sb AS (
    SELECT source_id, state, units, 2022 - year_built AS building_age,
           CASE WHEN walk_score = -1 THEN NULL ELSE walk_score END AS walk_score,
           CASE WHEN transit_score = -1 THEN NULL ELSE transit_score END AS transit_score,
           CASE WHEN bike_score = -1 THEN NULL ELSE bike_score END AS bike_score
    FROM buildings
)
SELECT state,
       nullif(median(CAST(units AS DOUBLE)), 0) AS state_median_units,
       nullif(median(CAST(building_age AS DOUBLE)), 0) AS state_median_building_age,
       nullif(median(CAST(walk_score AS DOUBLE)), 0) AS state_median_walk_score,
       nullif(median(CAST(transit_score AS DOUBLE)), 0) AS state_median_transit_score,
       nullif(median(CAST(bike_score AS DOUBLE)), 0) AS state_median_bike_score
FROM sb GROUP BY state
