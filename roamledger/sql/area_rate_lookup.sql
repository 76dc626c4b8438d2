-- CNY per GB of each distinct cleaned usage area label: whole leading digit run -> country -> rate,
-- a missing or zero rate taking the median of all rates.
WITH a AS (
  SELECT DISTINCT area FROM usage_raw
  WHERE area IS NOT NULL
    AND CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(ts AS TIMESTAMP) END IS NOT NULL
    AND try_cast(replace(usage_kb, ',', '') AS DOUBLE) >= 0
), c AS (
  SELECT area, nullif(regexp_extract(regexp_replace(area, '^\s+|\s+$', '', 'g'), '^(\d+)', 1), '') AS code FROM a
), med AS (SELECT median(cny_per_gb) AS m FROM roaming_rate)
SELECT c.area, c.code, coalesce(mm.country, c.area) AS country,
  CASE WHEN r.cny_per_gb IS NULL OR r.cny_per_gb = 0 THEN med.m ELSE r.cny_per_gb END AS cny_per_gb
FROM c LEFT JOIN mcc_map mm ON mm.mcc = c.code
LEFT JOIN roaming_rate r ON r.country = coalesce(mm.country, c.area)
CROSS JOIN med
