WITH c AS (SELECT *, count(*) AS n FROM card_feature_raw GROUP BY ALL),
u AS (SELECT *, count(*) AS n FROM user_tag_profile GROUP BY ALL),
t AS (SELECT *, count(*) AS n FROM tag_card_candidates GROUP BY ALL),
s AS (SELECT *, count(*) AS n FROM ctr_samples GROUP BY ALL)
SELECT 'card_feature_raw' AS source, dt, cid AS key, count(*) AS rows, CAST(sum(n) AS BIGINT) AS copies FROM c GROUP BY dt, cid HAVING count(*) >= 2
UNION ALL
SELECT 'user_tag_profile', dt, uid, count(*), CAST(sum(n) AS BIGINT) FROM u GROUP BY dt, uid HAVING count(*) >= 2
UNION ALL
SELECT 'tag_card_candidates', dt, style, count(*), CAST(sum(n) AS BIGINT) FROM t GROUP BY dt, style HAVING count(*) >= 2
UNION ALL
SELECT 'ctr_samples', dt, CAST(sample_id AS VARCHAR), count(*), CAST(sum(n) AS BIGINT) FROM s GROUP BY dt, sample_id HAVING count(*) >= 2
