WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
rated AS (SELECT DISTINCT item_id FROM v)
SELECT (SELECT count(*) FROM movies) AS n_movies,
       (SELECT count(*) FROM movies WHERE item_id IN (SELECT item_id FROM rated)) AS n_rated_movies,
       (SELECT count(*) FROM movies WHERE item_id NOT IN (SELECT item_id FROM rated)) AS n_unrated_movies,
       (SELECT count(*) FROM rated WHERE item_id NOT IN (SELECT item_id FROM movies)) AS n_rated_not_in_catalog,
       (SELECT count(*) FROM rated WHERE item_id NOT IN (SELECT item_id FROM item_factors)) AS n_rated_without_vector,
       (SELECT count(*) FROM item_factors WHERE item_id NOT IN (SELECT item_id FROM rated)) AS n_vectors_unrated
