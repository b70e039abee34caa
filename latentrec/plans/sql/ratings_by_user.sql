WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
)
SELECT user_id, CAST(count(*) AS BIGINT) AS n,
       list_sort(list({'item_id': item_id, 'rating': rating})) AS ratings
FROM v GROUP BY user_id
