WITH t AS (SELECT DISTINCT user_id FROM target_users WHERE user_id IS NOT NULL),
s AS (
  SELECT t.user_id, p.item_id, list_dot_product(u.features, p.features) AS score
  FROM t JOIN user_factors u ON t.user_id = u.user_id CROSS JOIN item_factors p
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id ASC) AS position FROM s)
SELECT user_id, CAST(position AS INTEGER) AS position, item_id, score FROM r WHERE position <= 10
