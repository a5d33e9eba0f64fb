WITH e AS (SELECT trim(unnest(string_split(line, ','))) AS t FROM feature_allow_list)
SELECT DISTINCT CAST(t AS BIGINT) AS id FROM e WHERE regexp_full_match(t, '-?[0-9]+')
