-- The customer segment table: rank-quantile scores (ties split by customer id),
-- half-even FM score, segment rules, spend clipped at 0 and ln(1 + x) features.
WITH rfm AS {compute_rfm},
rr AS (
  SELECT customer_id, row_number() OVER (ORDER BY recency, customer_id) AS rk,
         count(*) OVER () AS n
  FROM rfm WHERE recency IS NOT NULL
),
fr AS (
  SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) AS rk,
         count(*) OVER () AS n
  FROM rfm
),
mr AS (
  SELECT customer_id, row_number() OVER (ORDER BY monetary, customer_id) AS rk,
         count(*) OVER () AS n
  FROM rfm
),
scored AS (
  SELECT rfm.*,
         CAST(6 - CASE WHEN rr.rk IS NULL THEN NULL WHEN rr.n > 1 THEN greatest(1, ((rr.rk - 1) * 5 + rr.n - 2) // (rr.n - 1)) ELSE 1 END AS INTEGER) AS r_score,
         CAST(CASE WHEN fr.n > 1 THEN greatest(1, ((fr.rk - 1) * 5 + fr.n - 2) // (fr.n - 1)) ELSE 1 END AS INTEGER) AS f_score,
         CAST(CASE WHEN mr.n > 1 THEN greatest(1, ((mr.rk - 1) * 5 + mr.n - 2) // (mr.n - 1)) ELSE 1 END AS INTEGER) AS m_score
  FROM rfm
  LEFT JOIN rr USING (customer_id)
  JOIN fr USING (customer_id)
  JOIN mr USING (customer_id)
),
fm AS (
  SELECT *, CAST(round_even((f_score + m_score) / 2.0, 0) AS INTEGER) AS fm_score FROM scored
)
SELECT customer_id, recency, frequency,
       CASE WHEN CAST(monetary AS DOUBLE) < 0 THEN 0.0 ELSE CAST(monetary AS DOUBLE) END AS monetary,
       r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
       fm_score,
       CASE
         WHEN r_score >= 4 AND fm_score >= 4 THEN 'Champions'
         WHEN r_score >= 4 AND fm_score = 3 THEN 'Loyal Customers'
         WHEN r_score >= 4 AND fm_score = 2 THEN 'Potential Loyalists'
         WHEN r_score >= 4 AND fm_score = 1 THEN 'Recent Customers'
         WHEN r_score = 3 AND fm_score >= 3 THEN 'Loyal Customers'
         WHEN r_score = 3 AND fm_score = 2 THEN 'Promising'
         WHEN r_score = 3 AND fm_score = 1 THEN 'About to Sleep'
         WHEN r_score = 2 AND fm_score >= 3 THEN 'Need Attention'
         WHEN r_score = 2 AND fm_score <= 2 THEN 'Hibernating'
         WHEN r_score = 1 AND fm_score >= 4 THEN 'Can''t Lose'
         WHEN r_score = 1 AND fm_score = 3 THEN 'At Risk'
         WHEN r_score = 1 AND fm_score <= 2 THEN 'Lost'
         ELSE 'Other'
       END AS segment,
       CASE WHEN recency > -1 THEN ln(1 + recency) END AS recency_log,
       CASE WHEN frequency > -1 THEN ln(1 + frequency) END AS frequency_log,
       ln(1 + CASE WHEN CAST(monetary AS DOUBLE) < 0 THEN 0.0 ELSE CAST(monetary AS DOUBLE) END) AS monetary_log
FROM fm
