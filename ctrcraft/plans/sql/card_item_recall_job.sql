WITH m AS (SELECT DISTINCT dt, cid, aid FROM card_members WHERE aid IS NOT NULL),
rk AS (
  SELECT dt, aid, TRY_CAST(trim(sorting) AS DOUBLE) AS num FROM item_rank
  WHERE regexp_full_match(trim(sorting), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
),
r AS (SELECT DISTINCT dt, aid, CAST(trunc(num) AS BIGINT) AS sorting FROM rk WHERE num >= 0),
p AS (SELECT m.dt, m.cid, m.aid, r.sorting FROM m JOIN r ON m.dt = r.dt AND m.aid = r.aid),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt, cid ORDER BY sorting, aid) AS rnk,
         min(sorting) OVER (PARTITION BY dt, cid) AS mn
  FROM p
),
ci AS (
SELECT dt, cid, CAST(rnk AS INTEGER) AS rank, aid, sorting,
       CASE WHEN sorting = mn THEN 1.0 WHEN mn = 0 THEN 0.0 ELSE round(mn / sorting + 1e-12, 4) END AS score
FROM ranked WHERE rnk <= 50
)
SELECT cid, '{"cid":' || to_json(cid) || ',"aids":[' ||
       string_agg('[' || to_json(aid) || ',' || printf('%.4f', score) || ']', ',' ORDER BY rank) || ']}' AS value
FROM ci WHERE dt = (SELECT max(dt) FROM card_members) GROUP BY cid
