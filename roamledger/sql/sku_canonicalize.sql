-- Distinct raw order SKUs and their canonical form: trimmed, upper-cased, order prefix rules in order.
WITH s AS (
  SELECT DISTINCT sku AS sku_raw FROM order_export WHERE sku IS NOT NULL
), t AS (
  SELECT sku_raw, upper(regexp_replace(sku_raw, '^\s+|\s+$', '', 'g')) AS u FROM s
)
SELECT sku_raw,
       regexp_replace(regexp_replace(regexp_replace(u, '^TU-GK-', 'GK-'), '^GM-GK-', 'GK-'), '^MM-GK-', 'GK-') AS sku
FROM t
