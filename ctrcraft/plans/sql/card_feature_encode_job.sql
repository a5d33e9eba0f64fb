WITH d0 AS (SELECT DISTINCT * FROM card_feature_raw),
k0 AS (SELECT dt, cid FROM d0 GROUP BY dt, cid HAVING count(*) = 1),
r AS (SELECT d0.* FROM d0 JOIN k0 USING (dt, cid)),
cv AS (
  SELECT dt, "column", CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(txt AS DOUBLE) END AS value
  FROM (UNPIVOT (SELECT dt, cid, displaycnt, vvcnt, vvsec, funclickcnt, conclickcnt FROM r) ON displaycnt, vvcnt, vvsec, funclickcnt, conclickcnt INTO NAME "column" VALUE txt)
),
vals AS (SELECT * FROM cv WHERE value IS NOT NULL),
sz AS (SELECT dt, "column", count(*) AS n FROM vals GROUP BY dt, "column"),
tg AS (SELECT dt, "column", j, (j * n + 4) // 5 AS t FROM sz, (SELECT unnest(range(1, 5)) AS j)),
rk AS (SELECT dt, "column", value, row_number() OVER (PARTITION BY dt, "column" ORDER BY value) AS pos FROM vals),
hit AS (SELECT rk.dt, rk."column", tg.j, rk.value FROM rk JOIN tg ON rk.dt = tg.dt AND rk."column" = tg."column" AND rk.pos = tg.t),
cuts AS (SELECT dt, "column", list_sort(list(DISTINCT value)) AS cuts FROM hit GROUP BY dt, "column"),
cm AS (SELECT dt, max(CASE WHEN "column" = 'displaycnt' THEN cuts END) AS displaycnt,
  max(CASE WHEN "column" = 'vvcnt' THEN cuts END) AS vvcnt,
  max(CASE WHEN "column" = 'vvsec' THEN cuts END) AS vvsec,
  max(CASE WHEN "column" = 'funclickcnt' THEN cuts END) AS funclickcnt,
  max(CASE WHEN "column" = 'conclickcnt' THEN cuts END) AS conclickcnt FROM cuts GROUP BY dt),
qc AS (
SELECT r.dt, r.cid, r.fcid, r.areaid, r.styleid, r.typeid,
  CASE WHEN regexp_full_match(r.displaycnt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'displaycnt_' || CAST(len(list_filter(coalesce(cm.displaycnt, CAST([] AS DOUBLE[])), lambda x: x <= TRY_CAST(r.displaycnt AS DOUBLE))) AS VARCHAR) END AS displaycnt_bucketed,
  CASE WHEN regexp_full_match(r.vvcnt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'vvcnt_' || CAST(len(list_filter(coalesce(cm.vvcnt, CAST([] AS DOUBLE[])), lambda x: x <= TRY_CAST(r.vvcnt AS DOUBLE))) AS VARCHAR) END AS vvcnt_bucketed,
  CASE WHEN regexp_full_match(r.vvsec, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'vvsec_' || CAST(len(list_filter(coalesce(cm.vvsec, CAST([] AS DOUBLE[])), lambda x: x <= TRY_CAST(r.vvsec AS DOUBLE))) AS VARCHAR) END AS vvsec_bucketed,
  CASE WHEN regexp_full_match(r.funclickcnt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'funclickcnt_' || CAST(len(list_filter(coalesce(cm.funclickcnt, CAST([] AS DOUBLE[])), lambda x: x <= TRY_CAST(r.funclickcnt AS DOUBLE))) AS VARCHAR) END AS funclickcnt_bucketed,
  CASE WHEN regexp_full_match(r.conclickcnt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'conclickcnt_' || CAST(len(list_filter(coalesce(cm.conclickcnt, CAST([] AS DOUBLE[])), lambda x: x <= TRY_CAST(r.conclickcnt AS DOUBLE))) AS VARCHAR) END AS conclickcnt_bucketed
FROM r LEFT JOIN cm ON cm.dt = r.dt
),
base AS (SELECT cid FROM qc WHERE dt = (SELECT max(dt) FROM card_feature_raw)),
uq AS (UNPIVOT (SELECT dt, cid, fcid, areaid, styleid, typeid, displaycnt_bucketed, vvcnt_bucketed, vvsec_bucketed, funclickcnt_bucketed, conclickcnt_bucketed FROM qc) ON fcid, areaid, styleid, typeid, displaycnt_bucketed, vvcnt_bucketed, vvsec_bucketed, funclickcnt_bucketed, conclickcnt_bucketed INTO NAME col VALUE cell),
lq AS (SELECT dt, cid, col, list_filter(string_split(cell, ','), lambda x: x <> '' AND strpos(x, '-1') = 0) AS tl FROM uq),
tokens_all AS (SELECT dt, cid, col, unnest(tl) AS tok, generate_subscripts(tl, 1) AS pos FROM lq),
dday AS (SELECT max(dt) AS d FROM card_feature_raw),
ddict AS (SELECT feature, max(id) AS id FROM feature_code WHERE feature IS NOT NULL AND id IS NOT NULL AND dt = (SELECT d FROM dday) GROUP BY feature),
dtoks AS (SELECT cid, col, tok, pos FROM tokens_all WHERE dt = (SELECT d FROM dday)),
eids AS (
  SELECT t.cid, t.col, string_agg(CAST(x.id AS VARCHAR), ',' ORDER BY t.pos) AS ids
  FROM dtoks t JOIN ddict x ON x.feature = t.tok GROUP BY t.cid, t.col
),
eout AS (
  SELECT b.cid,
  coalesce(max(CASE WHEN eids.col = 'fcid' THEN eids.ids END), '-1') AS fcid,
  coalesce(max(CASE WHEN eids.col = 'areaid' THEN eids.ids END), '-1') AS areaid,
  coalesce(max(CASE WHEN eids.col = 'styleid' THEN eids.ids END), '-1') AS styleid,
  coalesce(max(CASE WHEN eids.col = 'typeid' THEN eids.ids END), '-1') AS typeid,
  coalesce(max(CASE WHEN eids.col = 'displaycnt_bucketed' THEN eids.ids END), '-1') AS displaycnt_bucketed,
  coalesce(max(CASE WHEN eids.col = 'vvcnt_bucketed' THEN eids.ids END), '-1') AS vvcnt_bucketed,
  coalesce(max(CASE WHEN eids.col = 'vvsec_bucketed' THEN eids.ids END), '-1') AS vvsec_bucketed,
  coalesce(max(CASE WHEN eids.col = 'funclickcnt_bucketed' THEN eids.ids END), '-1') AS funclickcnt_bucketed,
  coalesce(max(CASE WHEN eids.col = 'conclickcnt_bucketed' THEN eids.ids END), '-1') AS conclickcnt_bucketed
  FROM base b LEFT JOIN eids ON eids.cid = b.cid GROUP BY b.cid
)
SELECT * FROM eout WHERE fcid <> '-1' OR areaid <> '-1' OR styleid <> '-1' OR typeid <> '-1' OR displaycnt_bucketed <> '-1' OR vvcnt_bucketed <> '-1' OR vvsec_bucketed <> '-1' OR funclickcnt_bucketed <> '-1' OR conclickcnt_bucketed <> '-1'
