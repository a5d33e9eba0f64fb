SELECT dt, feature, list_sort(list(DISTINCT id)) AS ids, max(id) AS used FROM feature_code
WHERE feature IS NOT NULL AND id IS NOT NULL
GROUP BY dt, feature
HAVING count(DISTINCT id) >= 2
