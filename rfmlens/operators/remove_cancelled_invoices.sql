-- Raw lines without cancellations; a missing invoice is the text 'nan'.
SELECT coalesce(invoice, 'nan') AS invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM invoice_lines WHERE NOT starts_with(coalesce(invoice, 'nan'), 'C')
