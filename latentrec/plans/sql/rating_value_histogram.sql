WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
)
SELECT rating, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM v GROUP BY rating
