-- Later lines equal in all eight columns to no earlier line (nulls equal, NaN equal); repeats kept.
SELECT l.* FROM late_lines l
WHERE NOT EXISTS (
  SELECT 1 FROM invoice_lines i
  WHERE i.invoice IS NOT DISTINCT FROM l.invoice AND i.stock_code IS NOT DISTINCT FROM l.stock_code
    AND i.description IS NOT DISTINCT FROM l.description AND i.quantity IS NOT DISTINCT FROM l.quantity
    AND i.invoice_date IS NOT DISTINCT FROM l.invoice_date AND i.price IS NOT DISTINCT FROM l.price
    AND i.customer_id IS NOT DISTINCT FROM l.customer_id AND i.country IS NOT DISTINCT FROM l.country
)
