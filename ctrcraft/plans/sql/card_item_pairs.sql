WITH m AS (SELECT DISTINCT dt, cid, aid FROM card_members WHERE aid IS NOT NULL),
rk AS (
  SELECT dt, aid, TRY_CAST(trim(sorting) AS DOUBLE) AS num FROM item_rank
  WHERE regexp_full_match(trim(sorting), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
),
r AS (SELECT DISTINCT dt, aid, CAST(trunc(num) AS BIGINT) AS sorting FROM rk WHERE num >= 0)
SELECT m.dt, m.cid, m.aid, r.sorting FROM m JOIN r ON m.dt = r.dt AND m.aid = r.aid
