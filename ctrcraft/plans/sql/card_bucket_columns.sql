WITH d AS (SELECT DISTINCT * FROM card_feature_raw),
k AS (SELECT dt, cid FROM d GROUP BY dt, cid HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, cid)),
v AS (
  SELECT dt, cid, fcid, areaid, styleid, typeid,
    CASE WHEN regexp_full_match(displaycnt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(displaycnt AS DOUBLE) END AS displaycnt,
    CASE WHEN regexp_full_match(vvcnt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(vvcnt AS DOUBLE) END AS vvcnt,
    CASE WHEN regexp_full_match(vvsec, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(vvsec AS DOUBLE) END AS vvsec,
    CASE WHEN regexp_full_match(funclickcnt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(funclickcnt AS DOUBLE) END AS funclickcnt,
    CASE WHEN regexp_full_match(conclickcnt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(conclickcnt AS DOUBLE) END AS conclickcnt
  FROM r
)
SELECT dt, cid, fcid, areaid, styleid, typeid,
  'displaycnt_' || CAST(CAST(displaycnt >= 10 AS INT) + CAST(displaycnt >= 100 AS INT) + CAST(displaycnt >= 1000 AS INT) AS VARCHAR) AS displaycnt_bucketed,
  'vvcnt_' || CAST(CAST(vvcnt >= 10 AS INT) + CAST(vvcnt >= 100 AS INT) AS VARCHAR) AS vvcnt_bucketed,
  'vvsec_' || CAST(CAST(vvsec >= 60 AS INT) + CAST(vvsec >= 600 AS INT) + CAST(vvsec >= 6000 AS INT) AS VARCHAR) AS vvsec_bucketed,
  'funclickcnt_' || CAST(CAST(funclickcnt >= 5 AS INT) + CAST(funclickcnt >= 50 AS INT) AS VARCHAR) AS funclickcnt_bucketed,
  'conclickcnt_' || CAST(CAST(conclickcnt >= 5 AS INT) + CAST(conclickcnt >= 50 AS INT) AS VARCHAR) AS conclickcnt_bucketed
FROM v
