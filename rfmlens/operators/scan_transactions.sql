-- Raw lines typed: strict date parse, price as DECIMAL(18,4), NaN as null.
SELECT invoice, stock_code, description, quantity,
       CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
       CAST(CASE WHEN isfinite(price) THEN price END AS DECIMAL(18, 4)) AS price,
       CASE WHEN isfinite(customer_id) THEN customer_id END AS customer_id,
       country
FROM invoice_lines
