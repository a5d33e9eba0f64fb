WITH d AS (SELECT DISTINCT * FROM ctr_samples),
k AS (SELECT dt, sample_id FROM d GROUP BY dt, sample_id HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, sample_id) WHERE label IN (0, 1)),
e AS (SELECT dt, sample_id, label, unnest(string_split(coalesce(typeid, ''), ',')) AS x FROM r),
ids AS (SELECT DISTINCT dt, sample_id, label, TRY_CAST(x AS BIGINT) AS id FROM e WHERE regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL),
typed AS (
  SELECT r.dt, r.sample_id, r.label, ids.id FROM r LEFT JOIN ids ON ids.dt = r.dt AND ids.sample_id = r.sample_id
),
dict AS (SELECT dt, feature, max(id) AS id FROM feature_code WHERE feature IS NOT NULL AND id IS NOT NULL GROUP BY dt, feature),
j AS (
  SELECT DISTINCT t.dt, t.sample_id, t.label, coalesce(x.feature, 'unknown') AS card_type
  FROM typed t LEFT JOIN dict x ON x.dt = t.dt AND x.id = t.id
)
SELECT dt, card_type, count(*) AS impressions, CAST(sum(label) AS BIGINT) AS clicks, sum(label) / count(*) AS ctr
FROM j GROUP BY dt, card_type
