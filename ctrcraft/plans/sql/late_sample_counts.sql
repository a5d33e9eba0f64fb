WITH d AS (SELECT DISTINCT * FROM ctr_samples),
l AS (SELECT dt, strftime(timezone('UTC', ts), '%Y-%m-%d') AS ts_day, label FROM d WHERE ts IS NOT NULL)
SELECT dt, ts_day, count(*) AS samples, CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CAST(date_diff('day', CAST(ts_day AS DATE), CAST(dt AS DATE)) AS INTEGER) AS gap_days
FROM l WHERE ts_day < dt GROUP BY dt, ts_day
