WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
s AS (
  SELECT *, CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END AS split FROM v
),
g AS (SELECT avg(rating) AS g FROM s WHERE split = 'train'),
um AS (SELECT user_id, avg(rating) AS um FROM s WHERE split = 'train' GROUP BY user_id),
im AS (SELECT item_id, avg(rating) AS im FROM s WHERE split = 'train' GROUP BY item_id),
h AS (
  SELECT s.split, s.rating, g.g, um.um, im.im FROM s CROSS JOIN g
  LEFT JOIN um ON s.user_id = um.user_id LEFT JOIN im ON s.item_id = im.item_id
  WHERE s.split IN ('validation', 'test')
),
grid AS (SELECT * FROM (VALUES ('validation'), ('test')) a(split), (VALUES ('global'), ('user'), ('item')) b(baseline))
SELECT grid.split, grid.baseline, CAST(count(h.rating) AS BIGINT) AS n_rows,
       avg(power(h.rating - CASE grid.baseline WHEN 'global' THEN h.g
                                               WHEN 'user' THEN coalesce(h.um, h.g)
                                               ELSE coalesce(h.im, h.g) END, 2)) AS mse
FROM grid LEFT JOIN h ON h.split = grid.split GROUP BY grid.split, grid.baseline
