-- Scores with the sentinel -1 replaced by NULL.
SELECT source_id,
       CASE WHEN walk_score = -1 THEN NULL ELSE walk_score END AS walk_score,
       CASE WHEN transit_score = -1 THEN NULL ELSE transit_score END AS transit_score,
       CASE WHEN bike_score = -1 THEN NULL ELSE bike_score END AS bike_score
FROM buildings
