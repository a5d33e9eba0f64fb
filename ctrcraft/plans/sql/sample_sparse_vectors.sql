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
dm AS (SELECT dt, max(id) AS m FROM feature_code GROUP BY dt),
sm AS (SELECT dt, max(list_max(ids)) AS m FROM s GROUP BY dt),
w AS (SELECT coalesce(dm.dt, sm.dt) AS dt, CAST(greatest(coalesce(dm.m, -1), coalesce(sm.m, -1)) + 1 AS INTEGER) AS size FROM dm FULL JOIN sm ON dm.dt = sm.dt)
SELECT s.dt, s.sample_id, CAST(s.label AS DOUBLE) AS label, w.size, CAST(s.ids AS INTEGER[]) AS indices FROM s JOIN w ON w.dt = s.dt
