WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
per AS (SELECT item_id, count(*) AS n_rows, avg(rating) AS mean_rating FROM v GROUP BY item_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_rows DESC, item_id ASC) AS position FROM per)
SELECT CAST(position AS INTEGER) AS position, r.item_id, n_rows, mean_rating, m.title
FROM ranked r LEFT JOIN movies m ON r.item_id = m.item_id
WHERE position <= 100
