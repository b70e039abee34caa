WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
s AS (
  SELECT *, CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END AS split FROM v
),
tu AS (SELECT DISTINCT user_id FROM s WHERE split = 'train'),
ti AS (SELECT DISTINCT item_id FROM s WHERE split = 'train')
SELECT split, user_id, item_id, rating, ts,
       user_id NOT IN (SELECT user_id FROM tu) AS unseen_user,
       item_id NOT IN (SELECT item_id FROM ti) AS unseen_item
FROM s WHERE split <> 'train'
  AND (user_id NOT IN (SELECT user_id FROM tu) OR item_id NOT IN (SELECT item_id FROM ti))
