WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
)
SELECT max(user_id) AS max_user, max(item_id) AS max_item,
       max(user_id) + 1 AS user_dim, max(item_id) + 1 AS item_dim
FROM v
