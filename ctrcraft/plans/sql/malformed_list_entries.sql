WITH d AS (SELECT DISTINCT * FROM user_tag_profile),
k AS (SELECT dt, uid FROM d GROUP BY dt, uid HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, uid)),
u AS (UNPIVOT (SELECT dt, uid, style_clicks, style_atimes, search_style_atimes, type_clicks, type_atimes, search_type_atimes, area_clicks, area_atimes, search_area_atimes, sectionid_clicks FROM r) ON style_clicks, style_atimes, search_style_atimes, type_clicks, type_atimes, search_type_atimes, area_clicks, area_atimes, search_area_atimes, sectionid_clicks INTO NAME col VALUE cell),
cd AS (SELECT DISTINCT * FROM tag_card_candidates),
ck AS (SELECT dt, style FROM cd GROUP BY dt, style HAVING count(*) = 1),
cr AS (SELECT cd.* FROM cd JOIN ck USING (dt, style)),
cells AS (
  SELECT 'user_tag_profile' AS source, dt, uid AS key, col AS "column", cell FROM u WHERE cell <> '-1'
  UNION ALL
  SELECT 'tag_card_candidates', dt, style, 'cid_score', cid_score FROM cr WHERE cid_score IS NOT NULL AND cid_score <> '-1'
),
l AS (SELECT source, dt, key, "column", list_filter(string_split(cell, ','), lambda x: x <> '') AS ents FROM cells),
e AS (SELECT source, dt, key, "column", unnest(ents) AS entry, generate_subscripts(ents, 1) AS position FROM l),
p AS (
  SELECT *, CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, 1, strpos(entry, ':') - 1) ELSE entry END AS name,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, strpos(entry, ':') + 1) END AS vtext
  FROM e
),
q AS (
  SELECT source, dt, key, "column", CAST(position AS INTEGER) AS position, entry,
    CASE WHEN strpos(entry, '-1') > 0 THEN 'minus_one'
         WHEN vtext IS NULL THEN 'no_colon'
         WHEN NOT regexp_full_match(vtext, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_value'
         WHEN source = 'tag_card_candidates' AND (TRY_CAST(vtext AS DOUBLE) < 0 OR name = '') THEN 'negative'
         WHEN source = 'user_tag_profile' AND strpos(name, '_') = 0 THEN 'no_underscore' END AS reason
  FROM p
)
SELECT * FROM q WHERE reason IS NOT NULL
