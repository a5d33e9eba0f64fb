WITH accepted AS (
  SELECT dt, sample_id, min(cid) AS cid, min(label) AS label
  FROM (SELECT DISTINCT * FROM ctr_samples) GROUP BY dt, sample_id HAVING count(*) = 1 AND min(label) IN (0, 1)
)
SELECT d.dt, a.cid, count(*) AS impressions, CAST(sum(label) AS BIGINT) AS clicks, CAST(count(DISTINCT a.dt) AS INTEGER) AS active_days,
  sum(label) / count(*) AS click_rate
FROM (SELECT DISTINCT dt FROM ctr_samples) d
JOIN accepted a ON CAST(a.dt AS DATE) BETWEEN CAST(d.dt AS DATE) - 7 AND CAST(d.dt AS DATE) - 1
GROUP BY d.dt, a.cid
