WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
)
SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) * count(*) AS n_joined
FROM v GROUP BY user_id, item_id HAVING count(*) >= 2
