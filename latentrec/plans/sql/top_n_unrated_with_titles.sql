WITH t AS (SELECT DISTINCT user_id FROM target_users WHERE user_id IS NOT NULL),
cand AS (SELECT p.item_id, p.features, m.title FROM item_factors p JOIN movies m ON p.item_id = m.item_id),
rated AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE item_id IS NOT NULL),
s AS (
  SELECT t.user_id, c.item_id, c.title, list_dot_product(u.features, c.features) AS score
  FROM t JOIN user_factors u ON t.user_id = u.user_id CROSS JOIN cand c
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = t.user_id AND r.item_id = c.item_id)
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id ASC) AS position FROM s)
SELECT user_id, CAST(position AS INTEGER) AS position, item_id, title, score FROM r WHERE position <= 10
