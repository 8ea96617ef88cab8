-- Lines with a customer, the float customer number truncated to BIGINT.
SELECT invoice, stock_code, description, quantity, invoice_date, price,
       CAST(trunc(customer_id) AS BIGINT) AS customer_id, country
FROM invoice_lines WHERE customer_id IS NOT NULL AND isfinite(customer_id)
