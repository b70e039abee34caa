WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
)
SELECT item_id AS id,
       list_transform(range(10), lambda d:
         ('0x' || substr(md5(concat_ws(':', '42', 'item', CAST(item_id AS VARCHAR), CAST(d AS VARCHAR))), 1, 8))::BIGINT
         / 4294967296.0) AS features
FROM (SELECT DISTINCT item_id FROM v)
