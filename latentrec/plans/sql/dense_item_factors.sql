WITH v AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
m AS (SELECT max(item_id) AS mi FROM v),
ids AS (SELECT range AS id FROM m, range(0, m.mi + 1))
SELECT ids.id,
       coalesce(p.features, list_transform(range(10), lambda d:
         ('0x' || substr(md5(concat_ws(':', '42', 'item', CAST(ids.id AS VARCHAR), CAST(d AS VARCHAR))), 1, 8))::BIGINT
         / 4294967296.0)) AS features,
       CASE WHEN p.features IS NOT NULL THEN 'saved' ELSE 'initial' END AS source
FROM ids LEFT JOIN item_factors p ON ids.id = p.item_id
