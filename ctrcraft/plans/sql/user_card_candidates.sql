WITH u_d AS (SELECT DISTINCT * FROM user_tag_profile),
u_k AS (SELECT dt, uid FROM u_d GROUP BY dt, uid HAVING count(*) = 1),
u_r AS (SELECT u_d.* FROM u_d JOIN u_k USING (dt, uid)),
u_cells AS (
  SELECT dt, uid, 'clicks' AS side, list_filter(string_split(style_clicks, ','), lambda x: x <> '') AS l FROM u_r WHERE style_clicks IS NOT NULL
  UNION ALL
  SELECT dt, uid, 'atimes' AS side, list_filter(string_split(style_atimes, ','), lambda x: x <> '') AS l FROM u_r WHERE style_atimes IS NOT NULL
),
u_ent AS (SELECT dt, uid, side, unnest(l) AS entry, generate_subscripts(l, 1) AS position FROM u_cells),
u_parsed AS (
  SELECT dt, uid, side, position, entry,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, 1, strpos(entry, ':') - 1) ELSE entry END AS name,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, strpos(entry, ':') + 1) END AS vtext
  FROM u_ent
),
u_valid AS (
SELECT dt, uid, side, CAST(position AS INTEGER) AS position, name, string_split(name, '_')[-1] AS tag, TRY_CAST(vtext AS DOUBLE) AS value
FROM u_parsed
WHERE strpos(entry, '-1') = 0 AND vtext IS NOT NULL
  AND regexp_full_match(vtext, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND strpos(name, '_') > 0
  AND NOT (side = 'atimes' AND vtext = '0')

),
u_mx AS (SELECT dt, uid, side, max(value) AS m FROM u_valid GROUP BY dt, uid, side),
u_lastpos AS (SELECT *, row_number() OVER (PARTITION BY dt, uid, side, tag ORDER BY position DESC) AS rn FROM u_valid),
u_norm AS (
  SELECT l.dt, l.uid, l.side, l.tag, CASE WHEN u_mx.m = 0 THEN 0.0 ELSE l.value / u_mx.m END AS u_norm
  FROM u_lastpos l JOIN u_mx USING (dt, uid, side) WHERE rn = 1
),
u_aff AS (
  SELECT c.dt, c.uid, c.tag, c.u_norm + a.u_norm AS s
  FROM u_norm c JOIN u_norm a ON c.dt = a.dt AND c.uid = a.uid AND c.tag = a.tag AND c.side = 'clicks' AND a.side = 'atimes'
),
u_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt, uid ORDER BY s DESC, tag ASC) AS rnk, max(s) OVER (PARTITION BY dt, uid) AS best FROM u_aff
),
ut AS (
SELECT dt, uid, CAST(rnk AS INTEGER) AS rank, 'style_' || tag AS tag,
       CASE WHEN best = 0 THEN 1.0 ELSE round(s / best + 1e-12, 4) END AS score
FROM u_ranked WHERE rnk <= 3),
t_d AS (SELECT DISTINCT * FROM tag_card_candidates),
t_k AS (SELECT dt, style FROM t_d GROUP BY dt, style HAVING count(*) = 1),
t_r AS (SELECT t_d.* FROM t_d JOIN t_k USING (dt, style) WHERE cid_score IS NOT NULL),
t_cells AS (SELECT dt, style, list_filter(string_split(cid_score, ','), lambda x: x <> '') AS l FROM t_r),
t_ent AS (SELECT dt, style, unnest(l) AS entry, generate_subscripts(l, 1) AS position FROM t_cells),
t_parsed AS (
  SELECT dt, style, position,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, 1, strpos(entry, ':') - 1) ELSE entry END AS cid,
         CASE WHEN strpos(entry, ':') > 0 THEN substr(entry, strpos(entry, ':') + 1) END AS vtext
  FROM t_ent
),
t_valid AS (
  SELECT dt, style, position, cid, TRY_CAST(vtext AS DOUBLE) AS value FROM t_parsed
  WHERE vtext IS NOT NULL AND cid <> ''
    AND regexp_full_match(vtext, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(vtext AS DOUBLE) >= 0
),
t_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt, style ORDER BY value, position) AS rnk,
         min(value) OVER (PARTITION BY dt, style) AS m
  FROM t_valid
),
tc AS (
SELECT dt, 'style_' || style AS profile, CAST(rnk AS INTEGER) AS rank, cid, value,
       CASE WHEN value = m THEN 1.0 WHEN m = 0 THEN 0.0 ELSE round(m / value + 1e-12, 4) END AS score
FROM t_ranked WHERE rnk <= 10)
SELECT ut.dt, ut.uid, ut.rank AS tag_rank, tc.rank AS card_rank, ut.tag, tc.cid, ut.score AS tag_score, tc.score AS card_score
FROM ut JOIN tc ON ut.dt = tc.dt AND ut.tag = tc.profile
