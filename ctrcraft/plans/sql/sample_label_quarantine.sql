WITH g AS (SELECT *, count(*) AS n FROM ctr_samples GROUP BY ALL),
per AS (SELECT dt, sample_id, count(*) AS rows, sum(n) AS copies, min(label) AS lab FROM g GROUP BY dt, sample_id)
SELECT dt, sample_id, CASE WHEN rows >= 2 THEN 'conflict' ELSE 'bad_label' END AS reason,
       rows, CAST(copies AS BIGINT) AS copies
FROM per WHERE rows >= 2 OR lab IS NULL OR lab NOT IN (0, 1)
