-- Monetary in five rank buckets, ties split by customer number.
WITH rfm AS {compute_rfm},
r AS (SELECT customer_id, CAST(monetary AS DOUBLE) AS value,
             row_number() OVER (ORDER BY monetary, customer_id) AS rank, count(*) OVER () AS n
      FROM rfm WHERE monetary IS NOT NULL)
SELECT customer_id, value, rank,
       CAST(CASE WHEN n > 1 THEN greatest(1, ((rank - 1) * 5 + n - 2) // (n - 1)) ELSE 1 END AS INTEGER) AS label
FROM r
