WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
)
SELECT user_id, item_id, rating, ts FROM v
WHERE CAST(user_id AS DOUBLE) <= (SELECT CAST(max(user_id) AS DOUBLE) FROM v) * 0.4
