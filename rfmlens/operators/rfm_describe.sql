-- describe() of the customer features, rounded to 2 places half to even.
WITH rfm AS {compute_rfm},
long AS (
  SELECT 'customer_id' AS metric, CAST(customer_id AS DOUBLE) AS value FROM rfm
  UNION ALL SELECT 'recency', CAST(recency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM rfm
)
SELECT metric, count(value) AS count, round_even(avg(value), 2) AS mean, round_even(stddev_samp(value), 2) AS std,
       round_even(min(value), 2) AS min, round_even(quantile_cont(value, 0.25), 2) AS p25,
       round_even(quantile_cont(value, 0.5), 2) AS p50, round_even(quantile_cont(value, 0.75), 2) AS p75,
       round_even(max(value), 2) AS max
FROM long WHERE value IS NOT NULL GROUP BY metric
