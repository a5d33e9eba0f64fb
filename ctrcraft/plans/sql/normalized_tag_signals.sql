WITH d AS (SELECT DISTINCT * FROM user_tag_profile),
k AS (SELECT dt, uid FROM d GROUP BY dt, uid HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, uid)),
cells AS (
  SELECT dt, uid, 'clicks' AS side, list_filter(string_split(style_clicks, ','), lambda x: x <> '') AS l FROM r WHERE style_clicks IS NOT NULL
  UNION ALL
  SELECT dt, uid, 'atimes' AS side, list_filter(string_split(style_atimes, ','), lambda x: x <> '') AS l FROM r WHERE style_atimes IS NOT NULL
),
ent AS (SELECT dt, uid, side, unnest(l) AS entry, generate_subscripts(l, 1) AS position FROM cells),
parsed AS (
  SELECT dt, uid, side, position, entry,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, 1, strpos(entry, ':') - 1) ELSE entry END AS name,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, strpos(entry, ':') + 1) END AS vtext
  FROM ent
),
valid AS (
SELECT dt, uid, side, CAST(position AS INTEGER) AS position, name, string_split(name, '_')[-1] AS tag, TRY_CAST(vtext AS DOUBLE) AS value
FROM parsed
WHERE strpos(entry, '-1') = 0 AND vtext IS NOT NULL
  AND regexp_full_match(vtext, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND strpos(name, '_') > 0
  AND NOT (side = 'atimes' AND vtext = '0')

),
mx AS (SELECT dt, uid, side, max(value) AS m FROM valid GROUP BY dt, uid, side),
lastpos AS (SELECT *, row_number() OVER (PARTITION BY dt, uid, side, tag ORDER BY position DESC) AS rn FROM valid),
norm AS (
  SELECT l.dt, l.uid, l.side, l.tag, CASE WHEN mx.m = 0 THEN 0.0 ELSE l.value / mx.m END AS norm
  FROM lastpos l JOIN mx USING (dt, uid, side) WHERE rn = 1
)
SELECT dt, uid, side, tag, norm FROM norm
