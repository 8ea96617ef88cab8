-- Clean invoice lines: parse dates strictly, drop missing customers, cancellations
-- and non-positive quantity or price, and add the exact decimal line total.
SELECT coalesce(invoice, 'nan') AS invoice,
       stock_code,
       description,
       quantity,
       CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
       CAST(CASE WHEN isfinite(price) THEN price END AS DECIMAL(18, 4)) AS price,
       CAST(trunc(customer_id) AS BIGINT) AS customer_id,
       country,
       CAST(CAST(quantity AS DECIMAL(20, 0)) * CAST(CASE WHEN isfinite(price) THEN price END AS DECIMAL(18, 4)) AS DECIMAL(38, 4)) AS total_price
FROM invoice_lines
WHERE customer_id IS NOT NULL AND isfinite(customer_id)
  AND NOT starts_with(coalesce(invoice, 'nan'), 'C')
  AND quantity > 0 AND price > 0 AND isfinite(price)
