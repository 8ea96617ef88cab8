-- Per customer: floored days since the last dated purchase to one day after the
-- latest clean invoice time, distinct invoices and exact total spend.
WITH clean AS {clean_transactions},
activity AS (
  SELECT customer_id, max(invoice_date) AS last_purchase,
         count(DISTINCT invoice) AS frequency, sum(total_price) AS monetary
  FROM clean GROUP BY customer_id
),
snap AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM activity)
SELECT customer_id,
       CAST(floor(date_diff('microsecond', last_purchase, snapshot) / 86400000000) AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency,
       CAST(monetary AS DECIMAL(38, 4)) AS monetary
FROM activity, snap
