WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
s AS (
  SELECT *, CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END AS split FROM v
),
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) n(split))
SELECT n.split,
       CAST(count(s.user_id) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT s.item_id) AS BIGINT) AS n_items,
       CAST(count(DISTINCT (s.user_id, s.item_id)) FILTER (WHERE s.user_id IS NOT NULL) AS BIGINT) AS n_pairs
FROM names n LEFT JOIN s ON s.split = n.split GROUP BY n.split
