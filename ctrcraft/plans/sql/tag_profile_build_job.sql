WITH last_day AS (SELECT max(dt) AS dt FROM ctr_samples),
accepted AS (
  SELECT sample_id, min(uid) AS uid, min(cid) AS cid, min(label) AS label
  FROM (SELECT DISTINCT * FROM ctr_samples JOIN last_day USING (dt)) GROUP BY sample_id HAVING count(*) = 1 AND min(label) IN (0, 1)
),
cards AS (
  SELECT cid, min(styleid) AS styleid, min(typeid) AS typeid, min(areaid) AS areaid
  FROM (SELECT DISTINCT * FROM card_feature_raw JOIN last_day USING (dt)) GROUP BY cid HAVING count(*) = 1
),
tags AS (
  SELECT DISTINCT cid, family, family || '_' || regexp_extract(token, '_([0-9]+)$', 1) AS tag
  FROM (
    SELECT cid, 'style' AS family, unnest(string_split(styleid, ',')) AS token FROM cards
    UNION ALL SELECT cid, 'type', unnest(string_split(typeid, ',')) FROM cards
    UNION ALL SELECT cid, 'area', unnest(string_split(areaid, ',')) FROM cards
  )
  WHERE regexp_full_match(token, family || 'id_[0-9]+')
),
counted AS (SELECT uid, family, tag, count(*) AS n FROM accepted JOIN tags USING (cid) WHERE label = 1 GROUP BY ALL)
SELECT uid,
  coalesce(string_agg(tag || ':' || n, ',' ORDER BY n DESC, tag) FILTER (family = 'style'), '-1') AS style_clicks,
  coalesce(string_agg(tag || ':' || n, ',' ORDER BY n DESC, tag) FILTER (family = 'type'), '-1') AS type_clicks,
  coalesce(string_agg(tag || ':' || n, ',' ORDER BY n DESC, tag) FILTER (family = 'area'), '-1') AS area_clicks
FROM counted GROUP BY uid
