-- Each distinct invoice_date text (null included), its strict parse and its row count.
SELECT invoice_date AS invoice_date_text,
       CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
       count(*) AS rows
FROM invoice_lines GROUP BY invoice_date
