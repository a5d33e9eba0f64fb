WITH d AS (SELECT DISTINCT * FROM ctr_samples),
k AS (SELECT dt, sample_id FROM d GROUP BY dt, sample_id HAVING count(*) = 1),
r AS (SELECT d.* FROM d JOIN k USING (dt, sample_id) WHERE label IN (0, 1) AND d.dt = (SELECT max(dt) FROM ctr_samples)),
cells AS (SELECT dt, sample_id, unnest([style_clicks, style_atimes, search_style_atimes, type_clicks, type_atimes, search_type_atimes, area_clicks, area_atimes, search_area_atimes, sectionid_clicks, fcid, areaid, styleid, typeid, displaycnt, vvcnt, vvsec, funclickcnt, conclickcnt]) AS cell FROM r),
ent AS (SELECT dt, sample_id, unnest(string_split(cell, ',')) AS e FROM cells WHERE cell IS NOT NULL),
ids AS (
  SELECT dt, sample_id, list_sort(list(DISTINCT TRY_CAST(e AS BIGINT))) AS ids FROM ent
  WHERE regexp_full_match(e, '[0-9]+') AND TRY_CAST(e AS BIGINT) IS NOT NULL GROUP BY dt, sample_id
),
s AS (SELECT r.dt, r.sample_id, r.label, coalesce(ids.ids, CAST([] AS BIGINT[])) AS ids FROM r LEFT JOIN ids USING (dt, sample_id)),
o AS (SELECT sample_id, label, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) AS rn FROM s)
SELECT sample_id, label FROM o WHERE rn <= 100000
