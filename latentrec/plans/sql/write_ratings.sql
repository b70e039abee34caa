WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
)
SELECT concat_ws(',', CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR), CAST(rating AS VARCHAR), CAST(ts AS VARCHAR)) AS line
FROM v
