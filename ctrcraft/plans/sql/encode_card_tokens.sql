WITH d AS (SELECT DISTINCT * FROM card_feature_raw),
k AS (SELECT dt, cid FROM d GROUP BY dt, cid HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, cid)),
dict AS (SELECT dt, feature, max(id) AS id FROM feature_code WHERE feature IS NOT NULL AND id IS NOT NULL GROUP BY dt, feature),
u AS (UNPIVOT (SELECT dt, cid, fcid, areaid, styleid, typeid FROM r) ON fcid, areaid, styleid, typeid INTO NAME col VALUE cell),
l AS (SELECT dt, cid, col, list_filter(string_split(cell, ','), lambda x: x <> '' AND strpos(x, '-1') = 0) AS toks FROM u),
t AS (SELECT dt, cid, col, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM l),
e AS (
  SELECT t.dt, t.cid, t.col, string_agg(CAST(x.id AS VARCHAR), ',' ORDER BY t.pos) AS ids
  FROM t JOIN dict x ON x.dt = t.dt AND x.feature = t.tok GROUP BY t.dt, t.cid, t.col
)
SELECT r.dt, r.cid,
  coalesce(max(CASE WHEN e.col = 'fcid' THEN e.ids END), '-1') AS fcid,
  coalesce(max(CASE WHEN e.col = 'areaid' THEN e.ids END), '-1') AS areaid,
  coalesce(max(CASE WHEN e.col = 'styleid' THEN e.ids END), '-1') AS styleid,
  coalesce(max(CASE WHEN e.col = 'typeid' THEN e.ids END), '-1') AS typeid
FROM r LEFT JOIN e USING (dt, cid) GROUP BY r.dt, r.cid
