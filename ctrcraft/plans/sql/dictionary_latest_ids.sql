SELECT dt, feature, max(id) AS id FROM feature_code
WHERE feature IS NOT NULL AND id IS NOT NULL
GROUP BY dt, feature
