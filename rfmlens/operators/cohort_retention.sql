-- Customers of each first-purchase month who bought again, by months since.
WITH b AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM {clean_transactions} WHERE invoice_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM b GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, m) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(size) AS cohort_size, count(*) / any_value(size) AS retention
FROM b JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, m
