-- Mean over invoices of the invoice totals of clean lines.
WITH clean AS {clean_transactions}
SELECT CAST(sum(total_price) AS DOUBLE) / count(DISTINCT invoice) AS avg_order_value FROM clean
