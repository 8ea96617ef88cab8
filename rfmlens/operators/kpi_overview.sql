-- Headline figures of the overview.
WITH clean AS {clean_transactions},
seg AS {segment_customers},
c AS (SELECT count(*) AS total_customers, CAST(sum(CAST(monetary AS DECIMAL(38, 4))) AS DOUBLE) AS total_revenue FROM seg),
l AS (
  SELECT CAST(sum(total_price) AS DOUBLE) / count(DISTINCT invoice) AS avg_order_value,
         count(DISTINCT country) AS countries,
         strftime(min(invoice_date), '%b %Y') AS first_month,
         strftime(max(invoice_date), '%b %Y') AS last_month
  FROM clean
)
SELECT total_customers, total_revenue, avg_order_value, countries, first_month, last_month FROM c, l
