-- First five raw lines in a total order over all columns, nulls first.
SELECT * FROM invoice_lines
ORDER BY invoice NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST,
         invoice_date NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST
LIMIT 5
