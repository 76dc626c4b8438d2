-- Tokopedia payouts: canonical SKU by the marketplace prefix rules, positive amounts, first row per (invoice, sku).
WITH c AS (
  SELECT regexp_replace(invoice, '^\s+|\s+$', '', 'g') AS invoice,
         upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS u,
         try_cast(revenue AS DOUBLE) AS revenue, source_file, row_no
  FROM tokopedia_settlement
), k AS (
  SELECT invoice, revenue, source_file, row_no,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(u,
      '^TU-GK-', 'GK-'), '^GM-GK-', 'GK-'), '^MM-GK-', 'GK-'), '^GK-SEA4-', 'GK-SEA5-'), '^GK-SEA6-', 'GK-SEA5-'),
      '^GK-JPN-', 'GK-JPNPLUS-'), '^WG-SAU-', 'GK-SAU-'), '^WG-SGMY-', 'GK-SGMY-'), '^WG-JPN-', 'GK-JPNPLUS-'),
      '^WG-JPNM-', 'GK-JPNPLUS-'), '^WG-SEA5-', 'GK-SEA5-'), '^WG-DTAC-', 'GK-THA-'), '^SM-USA-', 'GK-USA-'),
      '^GM-', 'GK-') AS sku
  FROM c WHERE revenue > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY invoice, sku ORDER BY source_file, row_no) AS rn FROM k
)
SELECT invoice, sku, revenue FROM r WHERE rn = 1
