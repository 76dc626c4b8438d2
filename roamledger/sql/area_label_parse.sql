-- Country name and network prefix of each distinct cleaned usage area label.
WITH a AS (
  SELECT DISTINCT area FROM usage_raw
  WHERE area IS NOT NULL
    AND CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(ts AS TIMESTAMP) END IS NOT NULL
    AND try_cast(replace(usage_kb, ',', '') AS DOUBLE) >= 0
), t AS (
  SELECT area, regexp_replace(area, '^\s+|\s+$', '', 'g') AS s FROM a
)
SELECT t.area,
  CASE WHEN regexp_matches(s, '^[0-9]+ ') THEN regexp_replace(regexp_extract(s, '^[0-9]+ (.*)$', 1), '^\s+|\s+$', '', 'g')
       WHEN regexp_matches(s, '^[0-9]{3}') THEN coalesce(m.country, s)
       ELSE s END AS country,
  CASE WHEN regexp_matches(s, '^[0-9]+ ') THEN regexp_extract(s, '^([0-9]+) ', 1)
       WHEN regexp_matches(s, '^[0-9]{3}') THEN substr(s, 1, 3)
       ELSE '' END AS prefix
FROM t LEFT JOIN mcc_map m
  ON NOT regexp_matches(t.s, '^[0-9]+ ') AND regexp_matches(t.s, '^[0-9]{3}') AND m.mcc = substr(t.s, 1, 3)
