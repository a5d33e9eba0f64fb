WITH d AS (SELECT DISTINCT * FROM user_tag_profile),
k AS (SELECT dt, uid FROM d GROUP BY dt, uid HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, uid)),
u AS (UNPIVOT (SELECT dt, uid, style_clicks, style_atimes, search_style_atimes, type_clicks, type_atimes, search_type_atimes, area_clicks, area_atimes, search_area_atimes, sectionid_clicks FROM r) ON style_clicks, style_atimes, search_style_atimes, type_clicks, type_atimes, search_type_atimes, area_clicks, area_atimes, search_area_atimes, sectionid_clicks INTO NAME "column" VALUE cell),
l AS (SELECT dt, uid, "column", list_filter(string_split(cell, ','), lambda x: x <> '') AS ents FROM u),
t AS (SELECT dt, uid, "column", unnest(ents) AS entry, generate_subscripts(ents, 1) AS position FROM l),
p AS (
  SELECT dt, uid, "column", position,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, 1, strpos(entry, ':') - 1) ELSE entry END AS name,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, strpos(entry, ':') + 1) END AS vtext
  FROM t
)
SELECT dt, uid, "column", CAST(position AS INTEGER) AS position, name,
       CASE WHEN regexp_full_match(vtext, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(vtext AS DOUBLE) END AS value
FROM p
