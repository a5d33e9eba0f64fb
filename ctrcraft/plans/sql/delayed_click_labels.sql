WITH accepted AS (
  SELECT dt, sample_id, min(uid) AS uid, min(cid) AS cid, min(label) AS label, min(ts) AS ts
  FROM (SELECT DISTINCT * FROM ctr_samples) GROUP BY dt, sample_id HAVING count(*) = 1 AND min(label) IN (0, 1)
)
SELECT s.sample_id, s.uid, s.cid, s.ts, count(*) AS later_clicks,
  first(c.sample_id ORDER BY c.ts, c.sample_id) AS click_id, min(c.ts) AS click_ts
FROM accepted s JOIN accepted c ON s.uid = c.uid AND s.cid = c.cid AND c.label = 1 AND c.ts > s.ts AND c.ts <= s.ts + INTERVAL 24 HOUR
WHERE s.label = 0
GROUP BY s.dt, s.sample_id, s.uid, s.cid, s.ts
