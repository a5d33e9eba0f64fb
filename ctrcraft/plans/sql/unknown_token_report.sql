WITH d AS (SELECT DISTINCT * FROM card_feature_raw),
k AS (SELECT dt, cid FROM d GROUP BY dt, cid HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, cid)),
dict AS (SELECT dt, feature, max(id) AS id FROM feature_code WHERE feature IS NOT NULL AND id IS NOT NULL GROUP BY dt, feature),
u AS (UNPIVOT (SELECT dt, cid, fcid, areaid, styleid, typeid FROM r) ON fcid, areaid, styleid, typeid INTO NAME col VALUE cell),
l AS (SELECT dt, cid, col, list_filter(string_split(cell, ','), lambda x: x <> '' AND strpos(x, '-1') = 0) AS toks FROM u),
t AS (SELECT dt, cid, col, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM l),
c AS (
  SELECT t.dt, t.col AS "column", count(*) AS tokens,
         sum(CASE WHEN dict.id IS NULL THEN 1 ELSE 0 END) AS unknown,
         count(DISTINCT CASE WHEN dict.id IS NULL THEN t.tok END) AS unknown_distinct
  FROM t LEFT JOIN dict ON dict.dt = t.dt AND dict.feature = t.tok GROUP BY t.dt, t.col
),
grid AS (SELECT dt, c."column" FROM (SELECT DISTINCT dt FROM card_feature_raw), (VALUES ('fcid'), ('areaid'), ('styleid'), ('typeid')) c("column"))
SELECT g.dt, g."column", CAST(coalesce(c.tokens, 0) AS BIGINT) AS tokens, CAST(coalesce(c.unknown, 0) AS BIGINT) AS unknown,
       CAST(coalesce(c.unknown_distinct, 0) AS BIGINT) AS unknown_distinct
FROM grid g LEFT JOIN c ON c.dt = g.dt AND c."column" = g."column"
