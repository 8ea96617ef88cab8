-- Missing values per raw column (NaN counts as missing in DOUBLE columns).
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE invoice IS NULL) AS c_invoice,
         count(*) FILTER (WHERE stock_code IS NULL) AS c_stock_code,
         count(*) FILTER (WHERE description IS NULL) AS c_description,
         count(*) FILTER (WHERE quantity IS NULL) AS c_quantity,
         count(*) FILTER (WHERE invoice_date IS NULL) AS c_invoice_date,
         count(*) FILTER (WHERE price IS NULL OR NOT isfinite(price)) AS c_price,
         count(*) FILTER (WHERE customer_id IS NULL OR NOT isfinite(customer_id)) AS c_customer_id,
         count(*) FILTER (WHERE country IS NULL) AS c_country
  FROM invoice_lines
)
SELECT column_name, data_type, CAST(null_count AS BIGINT) AS null_count,
       round_even(100.0 * null_count / n, 2) AS null_pct
FROM (
  SELECT 'invoice' AS column_name, 'STRING' AS data_type, c_invoice AS null_count, n FROM c
  UNION ALL SELECT 'stock_code', 'STRING', c_stock_code, n FROM c
  UNION ALL SELECT 'description', 'STRING', c_description, n FROM c
  UNION ALL SELECT 'quantity', 'BIGINT', c_quantity, n FROM c
  UNION ALL SELECT 'invoice_date', 'STRING', c_invoice_date, n FROM c
  UNION ALL SELECT 'price', 'DOUBLE', c_price, n FROM c
  UNION ALL SELECT 'customer_id', 'DOUBLE', c_customer_id, n FROM c
  UNION ALL SELECT 'country', 'STRING', c_country, n FROM c
)
