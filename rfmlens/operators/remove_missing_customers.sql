-- Raw lines with a customer number (neither null nor NaN).
SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND isfinite(customer_id)
