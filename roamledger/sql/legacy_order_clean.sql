-- Historical orders: cleaned ids and SKU, strict date, first file row per (invoice, sim_id).
WITH c AS (
  SELECT ltrim(regexp_replace(invoice, '^\s+|\s+$', '', 'g'), '''') AS invoice,
         ltrim(regexp_replace(sim_id, '^\s+|\s+$', '', 'g'), '''') AS sim_id,
         upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku,
         CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(order_date AS DATE) END AS order_date,
         source_file, row_no
  FROM legacy_order
), r AS (
  SELECT *, row_number() OVER (PARTITION BY invoice, sim_id ORDER BY source_file, row_no) AS rn FROM c
)
SELECT invoice, sim_id, sku, order_date FROM r WHERE rn = 1
