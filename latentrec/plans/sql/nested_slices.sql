WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
m AS (SELECT CAST(max(user_id) AS DOUBLE) AS mu FROM v)
SELECT user_id, item_id, rating, ts, CAST(i AS INTEGER) AS slice
FROM v, m, range(1, 6) r(i)
WHERE CAST(user_id AS DOUBLE) <= mu * CAST(i AS DOUBLE) / 5.0
