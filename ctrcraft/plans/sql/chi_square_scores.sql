WITH d AS (SELECT DISTINCT * FROM ctr_samples),
k AS (SELECT dt, sample_id FROM d GROUP BY dt, sample_id HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, sample_id) WHERE label IN (0, 1)),
cells AS (SELECT dt, sample_id, unnest([style_clicks, style_atimes, search_style_atimes, type_clicks, type_atimes, search_type_atimes, area_clicks, area_atimes, search_area_atimes, sectionid_clicks, fcid, areaid, styleid, typeid, displaycnt, vvcnt, vvsec, funclickcnt, conclickcnt]) AS cell FROM r),
ent AS (SELECT dt, sample_id, unnest(string_split(cell, ',')) AS e FROM cells WHERE cell IS NOT NULL),
ids AS (
  SELECT dt, sample_id, list_sort(list(DISTINCT TRY_CAST(e AS BIGINT))) AS ids FROM ent
  WHERE regexp_full_match(e, '[0-9]+') AND TRY_CAST(e AS BIGINT) IS NOT NULL GROUP BY dt, sample_id
),
s AS (SELECT r.dt, r.sample_id, r.label, coalesce(ids.ids, CAST([] AS BIGINT[])) AS ids FROM r LEFT JOIN ids USING (dt, sample_id)),
pq AS (SELECT dt, CAST(sum(label) AS DOUBLE) AS P, CAST(sum(1 - label) AS DOUBLE) AS Q FROM s GROUP BY dt),
ex AS (SELECT dt, label, unnest(ids) AS id FROM s),
ab AS (SELECT dt, id, sum(label) AS a, sum(1 - label) AS b FROM ex GROUP BY dt, id),
st AS (
  SELECT ab.dt, ab.id, CAST(ab.a AS BIGINT) AS a, CAST(ab.b AS BIGINT) AS b,
         CAST(ab.a AS DOUBLE) AS ad, CAST(ab.b AS DOUBLE) AS bd, pq.P, pq.Q
  FROM ab JOIN pq USING (dt)
),
sc AS (
  SELECT dt, id, a, b,
         CASE WHEN (ad + bd) * ((P + Q) - ad - bd) * P * Q = 0 THEN 0.0
              ELSE (P + Q) * ((ad * Q - bd * P) * (ad * Q - bd * P)) / ((ad + bd) * ((P + Q) - ad - bd) * P * Q) END AS statistic
  FROM st
)
SELECT dt, id, a, b, statistic FROM sc
