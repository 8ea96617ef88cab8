-- Before and after cleaning, rounded half to even.
WITH clean AS {clean_transactions},
raw AS (SELECT count(*) AS raw_rows FROM invoice_lines),
s AS (
  SELECT count(*) AS clean_rows, count(DISTINCT customer_id) AS clean_customers,
         count(DISTINCT invoice) AS clean_invoices, count(DISTINCT country) AS clean_countries,
         min(invoice_date) AS date_min, max(invoice_date) AS date_max,
         sum(total_price) AS revenue
  FROM clean
)
SELECT raw_rows, clean_rows, raw_rows - clean_rows AS rows_removed,
       round_even((1.0 - CAST(clean_rows AS DOUBLE) / raw_rows) * 100.0, 2) AS removal_pct,
       clean_customers, clean_invoices, clean_countries, date_min, date_max,
       CAST(round_even(revenue, 2) AS DOUBLE) AS total_revenue,
       round_even(CAST(revenue AS DOUBLE) / clean_invoices, 2) AS avg_order_value
FROM raw, s
