WITH d AS (SELECT DISTINCT * FROM tag_card_candidates),
k AS (SELECT dt, style FROM d GROUP BY dt, style HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, style) WHERE cid_score IS NOT NULL),
cells AS (SELECT dt, style, list_filter(string_split(cid_score, ','), lambda x: x <> '') AS l FROM r),
ent AS (SELECT dt, style, unnest(l) AS entry, generate_subscripts(l, 1) AS position FROM cells),
parsed AS (
  SELECT dt, style, position,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, 1, strpos(entry, ':') - 1) ELSE entry END AS cid,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, strpos(entry, ':') + 1) END AS vtext
  FROM ent
),
valid AS (
  SELECT dt, style, position, cid, TRY_CAST(vtext AS DOUBLE) AS value FROM parsed
  WHERE vtext IS NOT NULL AND cid <> ''
    AND regexp_full_match(vtext, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(vtext AS DOUBLE) >= 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt, style ORDER BY value, position) AS rnk,
         min(value) OVER (PARTITION BY dt, style) AS m
  FROM valid
),
tc AS (
SELECT dt, 'style_' || style AS profile, CAST(rnk AS INTEGER) AS rank, cid, value,
       CASE WHEN value = m THEN 1.0 WHEN m = 0 THEN 0.0 ELSE round(m / value + 1e-12, 4) END AS score
FROM ranked WHERE rnk <= 10
)
SELECT profile, '{"mtype":"p2c","profile":' || to_json(profile) || ',"cids":[' ||
       string_agg('[' || to_json(cid) || ',' || printf('%.4f', score) || ']', ',' ORDER BY rank) || ']}' AS value
FROM tc WHERE dt = (SELECT max(dt) FROM tag_card_candidates) GROUP BY profile
