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
a AS (SELECT dt, uid, col, list_sort(list(DISTINCT token)) AS toks FROM t GROUP BY dt, uid, col)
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
