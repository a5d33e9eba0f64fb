WITH d0 AS (SELECT DISTINCT * FROM card_feature_raw),
k0 AS (SELECT dt, cid FROM d0 GROUP BY dt, cid HAVING count(*) = 1),
r AS (SELECT d0.* FROM d0 JOIN k0 USING (dt, cid)),
d AS (SELECT DISTINCT * FROM user_tag_profile),
k AS (SELECT dt, uid FROM d GROUP BY dt, uid HAVING count(*) = 1),
cv AS (
  SELECT dt, "column", CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(txt AS DOUBLE) END AS value
  FROM (UNPIVOT (SELECT dt, cid, displaycnt, vvcnt, vvsec, funclickcnt, conclickcnt FROM r) ON displaycnt, vvcnt, vvsec, funclickcnt, conclickcnt INTO NAME "column" VALUE txt)
),
pr AS (SELECT * FROM d JOIN k USING (dt, uid) WHERE style_clicks IS NOT NULL AND style_atimes IS NOT NULL AND search_style_atimes IS NOT NULL AND type_clicks IS NOT NULL AND type_atimes IS NOT NULL AND search_type_atimes IS NOT NULL AND area_clicks IS NOT NULL AND area_atimes IS NOT NULL AND search_area_atimes IS NOT NULL AND sectionid_clicks IS NOT NULL),
uu AS (UNPIVOT (SELECT dt, uid, style_clicks, style_atimes, search_style_atimes, type_clicks, type_atimes, search_type_atimes, area_clicks, area_atimes, search_area_atimes, sectionid_clicks FROM pr) ON style_clicks, style_atimes, search_style_atimes, type_clicks, type_atimes, search_type_atimes, area_clicks, area_atimes, search_area_atimes, sectionid_clicks INTO NAME "column" VALUE cell),
ue AS (SELECT dt, "column", unnest(list_filter(string_split(cell, ','), lambda x: x <> '')) AS entry FROM uu),
uv AS (
  SELECT dt, "column", TRY_CAST(substr(entry, strpos(entry, ':') + 1) AS DOUBLE) AS value FROM ue
  WHERE strpos(entry, '-1') = 0 AND strpos(entry, ':') > 0 AND regexp_full_match(substr(entry, strpos(entry, ':') + 1), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
),
allv AS (SELECT * FROM cv UNION ALL SELECT * FROM uv),
vals AS (SELECT * FROM allv WHERE value IS NOT NULL),
sz AS (SELECT dt, "column", count(*) AS n FROM vals GROUP BY dt, "column"),
tg AS (SELECT dt, "column", j, (j * n + 4) // 5 AS t FROM sz, (SELECT unnest(range(1, 5)) AS j)),
rk AS (SELECT dt, "column", value, row_number() OVER (PARTITION BY dt, "column" ORDER BY value) AS pos FROM vals),
hit AS (SELECT rk.dt, rk."column", tg.j, rk.value FROM rk JOIN tg ON rk.dt = tg.dt AND rk."column" = tg."column" AND rk.pos = tg.t)
SELECT dt, "column", list_sort(list(DISTINCT value)) AS cuts FROM hit GROUP BY dt, "column"
