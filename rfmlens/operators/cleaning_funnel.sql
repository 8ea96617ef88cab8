-- Rows after each cleaning step; the steps act on single rows.
WITH flags AS (
  SELECT (customer_id IS NOT NULL AND isfinite(customer_id)) AS has_customer,
         NOT starts_with(coalesce(invoice, 'nan'), 'C') AS not_cancelled,
         coalesce(quantity > 0 AND price > 0 AND isfinite(price), false) AS positive
  FROM invoice_lines
),
c AS (
  SELECT count(*) AS c0,
         count(*) FILTER (WHERE has_customer) AS c2,
         count(*) FILTER (WHERE has_customer AND not_cancelled) AS c4,
         count(*) FILTER (WHERE has_customer AND not_cancelled AND positive) AS c5
  FROM flags
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT 0 AS step_no, 'Start' AS step, c0 AS n_rows FROM c
  UNION ALL SELECT 1, 'Parse dates', c0 FROM c
  UNION ALL SELECT 2, 'Remove missing customers', c2 FROM c
  UNION ALL SELECT 3, 'Cast Customer ID', c2 FROM c
  UNION ALL SELECT 4, 'Remove cancelled orders', c4 FROM c
  UNION ALL SELECT 5, 'Remove negative values', c5 FROM c
  UNION ALL SELECT 6, 'Add TotalPrice column', c5 FROM c
)
