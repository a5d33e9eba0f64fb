WITH d AS (SELECT DISTINCT * FROM user_tag_profile),
k AS (SELECT dt, uid FROM d GROUP BY dt, uid HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, uid)),
rc AS (SELECT * FROM r WHERE style_clicks IS NOT NULL AND style_atimes IS NOT NULL AND search_style_atimes IS NOT NULL AND type_clicks IS NOT NULL AND type_atimes IS NOT NULL AND search_type_atimes IS NOT NULL AND area_clicks IS NOT NULL AND area_atimes IS NOT NULL AND search_area_atimes IS NOT NULL AND sectionid_clicks IS NOT NULL),
u AS (UNPIVOT (SELECT dt, uid, style_clicks, style_atimes, search_style_atimes, type_clicks, type_atimes, search_type_atimes, area_clicks, area_atimes, search_area_atimes, sectionid_clicks FROM rc) ON style_clicks, style_atimes, search_style_atimes, type_clicks, type_atimes, search_type_atimes, area_clicks, area_atimes, search_area_atimes, sectionid_clicks INTO NAME col VALUE cell),
e AS (SELECT dt, uid, col, unnest(list_filter(string_split(cell, ','), lambda x: x <> '')) AS entry FROM u),
p AS (
  SELECT dt, uid, col, substr(entry, 1, strpos(entry, ':') - 1) AS name, TRY_CAST(substr(entry, strpos(entry, ':') + 1) AS DOUBLE) AS value
  FROM e
  WHERE strpos(entry, '-1') = 0 AND strpos(entry, ':') > 0 AND regexp_full_match(substr(entry, strpos(entry, ':') + 1), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
),
t AS (
  SELECT dt, uid, col, name || '_' || CAST(
    CASE WHEN col LIKE '%_clicks' THEN CAST(value >= 30 AS INT) + CAST(value >= 60 AS INT) + CAST(value >= 90 AS INT)
         ELSE CAST(value >= 3000 AS INT) + CAST(value >= 6000 AS INT) + CAST(value >= 9000 AS INT) END AS VARCHAR) AS token
  FROM p
),
a AS (SELECT dt, uid, col, list_sort(list(DISTINCT token)) AS toks FROM t GROUP BY dt, uid, col),
ub AS (
SELECT rc.dt, rc.uid,
  coalesce(max(CASE WHEN a.col = 'style_clicks' THEN a.toks END), CAST([] AS VARCHAR[])) AS style_clicks_bucketed,
  coalesce(max(CASE WHEN a.col = 'style_atimes' THEN a.toks END), CAST([] AS VARCHAR[])) AS style_atimes_bucketed,
  coalesce(max(CASE WHEN a.col = 'search_style_atimes' THEN a.toks END), CAST([] AS VARCHAR[])) AS search_style_atimes_bucketed,
  coalesce(max(CASE WHEN a.col = 'type_clicks' THEN a.toks END), CAST([] AS VARCHAR[])) AS type_clicks_bucketed,
  coalesce(max(CASE WHEN a.col = 'type_atimes' THEN a.toks END), CAST([] AS VARCHAR[])) AS type_atimes_bucketed,
  coalesce(max(CASE WHEN a.col = 'search_type_atimes' THEN a.toks END), CAST([] AS VARCHAR[])) AS search_type_atimes_bucketed,
  coalesce(max(CASE WHEN a.col = 'area_clicks' THEN a.toks END), CAST([] AS VARCHAR[])) AS area_clicks_bucketed,
  coalesce(max(CASE WHEN a.col = 'area_atimes' THEN a.toks END), CAST([] AS VARCHAR[])) AS area_atimes_bucketed,
  coalesce(max(CASE WHEN a.col = 'search_area_atimes' THEN a.toks END), CAST([] AS VARCHAR[])) AS search_area_atimes_bucketed,
  coalesce(max(CASE WHEN a.col = 'sectionid_clicks' THEN a.toks END), CAST([] AS VARCHAR[])) AS sectionid_clicks_bucketed
FROM rc LEFT JOIN a ON a.dt = rc.dt AND a.uid = rc.uid GROUP BY rc.dt, rc.uid
),
base AS (SELECT uid FROM ub WHERE dt = (SELECT max(dt) FROM user_tag_profile)),
uq AS (UNPIVOT (SELECT dt, uid, style_clicks_bucketed, style_atimes_bucketed, search_style_atimes_bucketed, type_clicks_bucketed, type_atimes_bucketed, search_type_atimes_bucketed, area_clicks_bucketed, area_atimes_bucketed, search_area_atimes_bucketed, sectionid_clicks_bucketed FROM ub) ON style_clicks_bucketed, style_atimes_bucketed, search_style_atimes_bucketed, type_clicks_bucketed, type_atimes_bucketed, search_type_atimes_bucketed, area_clicks_bucketed, area_atimes_bucketed, search_area_atimes_bucketed, sectionid_clicks_bucketed INTO NAME col VALUE tl),
tokens_all AS (SELECT dt, uid, col, unnest(tl) AS tok, generate_subscripts(tl, 1) AS pos FROM uq),
dday AS (SELECT max(dt) AS d FROM user_tag_profile),
ddict AS (SELECT feature, max(id) AS id FROM feature_code WHERE feature IS NOT NULL AND id IS NOT NULL AND dt = (SELECT d FROM dday) GROUP BY feature),
dtoks AS (SELECT uid, col, tok, pos FROM tokens_all WHERE dt = (SELECT d FROM dday)),
eids AS (
  SELECT t.uid, t.col, string_agg(CAST(x.id AS VARCHAR), ',' ORDER BY t.pos) AS ids
  FROM dtoks t JOIN ddict x ON x.feature = t.tok GROUP BY t.uid, t.col
),
eout AS (
  SELECT b.uid,
  coalesce(max(CASE WHEN eids.col = 'style_clicks_bucketed' THEN eids.ids END), '-1') AS style_clicks_bucketed,
  coalesce(max(CASE WHEN eids.col = 'style_atimes_bucketed' THEN eids.ids END), '-1') AS style_atimes_bucketed,
  coalesce(max(CASE WHEN eids.col = 'search_style_atimes_bucketed' THEN eids.ids END), '-1') AS search_style_atimes_bucketed,
  coalesce(max(CASE WHEN eids.col = 'type_clicks_bucketed' THEN eids.ids END), '-1') AS type_clicks_bucketed,
  coalesce(max(CASE WHEN eids.col = 'type_atimes_bucketed' THEN eids.ids END), '-1') AS type_atimes_bucketed,
  coalesce(max(CASE WHEN eids.col = 'search_type_atimes_bucketed' THEN eids.ids END), '-1') AS search_type_atimes_bucketed,
  coalesce(max(CASE WHEN eids.col = 'area_clicks_bucketed' THEN eids.ids END), '-1') AS area_clicks_bucketed,
  coalesce(max(CASE WHEN eids.col = 'area_atimes_bucketed' THEN eids.ids END), '-1') AS area_atimes_bucketed,
  coalesce(max(CASE WHEN eids.col = 'search_area_atimes_bucketed' THEN eids.ids END), '-1') AS search_area_atimes_bucketed,
  coalesce(max(CASE WHEN eids.col = 'sectionid_clicks_bucketed' THEN eids.ids END), '-1') AS sectionid_clicks_bucketed
  FROM base b LEFT JOIN eids ON eids.uid = b.uid GROUP BY b.uid
),
uj AS (
SELECT * FROM eout WHERE style_clicks_bucketed <> '-1' OR style_atimes_bucketed <> '-1' OR search_style_atimes_bucketed <> '-1' OR type_clicks_bucketed <> '-1' OR type_atimes_bucketed <> '-1' OR search_type_atimes_bucketed <> '-1' OR area_clicks_bucketed <> '-1' OR area_atimes_bucketed <> '-1' OR search_area_atimes_bucketed <> '-1' OR sectionid_clicks_bucketed <> '-1'
)
SELECT uid, '{"mtype":"u2f","uid":' || to_json(uid) || ',"features":[' || array_to_string(list_filter([CASE WHEN style_clicks_bucketed = '-1' THEN NULL ELSE style_clicks_bucketed END, CASE WHEN style_atimes_bucketed = '-1' THEN NULL ELSE style_atimes_bucketed END, CASE WHEN search_style_atimes_bucketed = '-1' THEN NULL ELSE search_style_atimes_bucketed END, CASE WHEN type_clicks_bucketed = '-1' THEN NULL ELSE type_clicks_bucketed END, CASE WHEN type_atimes_bucketed = '-1' THEN NULL ELSE type_atimes_bucketed END, CASE WHEN search_type_atimes_bucketed = '-1' THEN NULL ELSE search_type_atimes_bucketed END, CASE WHEN area_clicks_bucketed = '-1' THEN NULL ELSE area_clicks_bucketed END, CASE WHEN area_atimes_bucketed = '-1' THEN NULL ELSE area_atimes_bucketed END, CASE WHEN search_area_atimes_bucketed = '-1' THEN NULL ELSE search_area_atimes_bucketed END, CASE WHEN sectionid_clicks_bucketed = '-1' THEN NULL ELSE sectionid_clicks_bucketed END], lambda x: x IS NOT NULL), ',') || ']}' AS value FROM uj
