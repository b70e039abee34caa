WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
c AS (SELECT user_id, count(*) AS c FROM v GROUP BY user_id)
SELECT c AS n_ratings, count(*) AS n_users, c * count(*) AS n_rows FROM c GROUP BY c
