-- Spend clipped at 0 and ln(1 + x) of the three features.
WITH rfm AS {compute_rfm},
c AS (SELECT customer_id, recency, frequency,
             CASE WHEN CAST(monetary AS DOUBLE) < 0 THEN 0.0 ELSE CAST(monetary AS DOUBLE) END AS monetary FROM rfm)
SELECT customer_id, recency, frequency, monetary,
       CASE WHEN recency > -1 THEN ln(1 + recency) END AS recency_log,
       CASE WHEN frequency > -1 THEN ln(1 + frequency) END AS frequency_log,
       CASE WHEN monetary > -1 THEN ln(1 + monetary) END AS monetary_log
FROM c
