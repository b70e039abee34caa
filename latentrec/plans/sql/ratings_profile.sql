WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
d AS (SELECT DISTINCT user_id, item_id, rating, ts FROM v)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM v) AS n_valid,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM v) AS n_invalid,
       (SELECT count(DISTINCT user_id) FROM v) AS n_users,
       (SELECT count(DISTINCT item_id) FROM v) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM v)) AS n_pairs,
       (SELECT count(*) FROM v) - (SELECT count(*) FROM d) AS n_repeats,
       (SELECT min(ts) FROM v) AS min_ts,
       (SELECT max(ts) FROM v) AS max_ts
