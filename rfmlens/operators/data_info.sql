-- One-row profile of the raw lines.
SELECT count(*) AS n_rows, CAST(8 AS INTEGER) AS n_columns,
       min(CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END) AS date_min,
       max(CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END) AS date_max,
       count(DISTINCT CASE WHEN isfinite(customer_id) THEN customer_id END) AS unique_customers,
       count(DISTINCT invoice) AS unique_invoices,
       count(DISTINCT country) AS countries
FROM invoice_lines
