-- Every raw line with its exact decimal total (null where quantity or price is missing).
SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * CAST(CASE WHEN isfinite(price) THEN price END AS DECIMAL(18, 4))
               AS DECIMAL(38, 4)) AS total_price
FROM invoice_lines
