-- Expired, cleaned and deduplicated subscriptions, each cut to end a day before the SIM's next start.
WITH c AS (
  SELECT regexp_replace(sim_id, '[^0-9]', '', 'g') AS sim_id, package, status,
    CASE WHEN regexp_matches(start_ts, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(start_ts AS TIMESTAMP) END AS start_ts,
    CASE WHEN regexp_matches(end_ts, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(end_ts AS TIMESTAMP) END AS end_ts
  FROM subscription_raw
), d AS (
  SELECT DISTINCT sim_id, package, status, start_ts, end_ts FROM c
  WHERE package IS NOT NULL AND start_ts IS NOT NULL
), e AS (
  SELECT *, lead(start_ts) OVER (PARTITION BY sim_id ORDER BY start_ts, end_ts NULLS LAST, package NULLS LAST) AS nxt
  FROM d WHERE lower(status) = 'expired'
)
SELECT sim_id, package, start_ts,
  CASE WHEN nxt IS NOT NULL AND end_ts >= nxt THEN nxt - INTERVAL 1 DAY ELSE end_ts END AS end_ts,
  CAST(floor(date_diff('microsecond', start_ts, end_ts) / 86400000000.0) + 1 AS INTEGER) AS span_days
FROM e
