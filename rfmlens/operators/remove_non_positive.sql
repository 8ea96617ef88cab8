-- Raw lines with positive quantity and positive (non-NaN) price.
SELECT * FROM invoice_lines WHERE quantity > 0 AND price > 0 AND isfinite(price)
