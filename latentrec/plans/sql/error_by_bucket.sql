WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
u AS (SELECT user_id, features AS uf FROM user_factors),
p AS (SELECT item_id, features AS pf FROM item_factors),
pred AS (
  SELECT v.user_id, v.item_id, v.rating, v.ts, list_dot_product(u.uf, p.pf) AS prediction
  FROM v LEFT JOIN u ON v.user_id = u.user_id LEFT JOIN p ON v.item_id = p.item_id
)
SELECT CAST(ts % 10 AS INTEGER) AS bucket, count(*) AS n_rows, count(prediction) AS n_scored,
       avg(power(rating - prediction, 2)) AS mse
FROM pred GROUP BY ts % 10
