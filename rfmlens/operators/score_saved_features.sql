-- Scores and segments of every saved run, each run ranked on its own; conflicting customers left out.
WITH d AS (SELECT DISTINCT * FROM feature_snapshots),
k AS (SELECT * FROM d WHERE (run_id, customer_id) IN (
        SELECT (run_id, customer_id) FROM d GROUP BY run_id, customer_id HAVING count(*) = 1)),
rr AS (SELECT run_id, customer_id, row_number() OVER (PARTITION BY run_id ORDER BY recency, customer_id) AS rk,
              count(*) OVER (PARTITION BY run_id) AS n FROM k WHERE recency IS NOT NULL),
fr AS (SELECT run_id, customer_id, row_number() OVER (PARTITION BY run_id ORDER BY frequency, customer_id) AS rk,
              count(*) OVER (PARTITION BY run_id) AS n FROM k WHERE frequency IS NOT NULL),
mr AS (SELECT run_id, customer_id, row_number() OVER (PARTITION BY run_id ORDER BY monetary, customer_id) AS rk,
              count(*) OVER (PARTITION BY run_id) AS n FROM k WHERE monetary IS NOT NULL),
s AS (
  SELECT k.run_id, k.customer_id,
         CAST(6 - CASE WHEN rr.rk IS NULL THEN NULL WHEN rr.n > 1 THEN greatest(1, ((rr.rk - 1) * 5 + rr.n - 2) // (rr.n - 1)) ELSE 1 END AS INTEGER) AS r_score,
         CAST(CASE WHEN fr.n > 1 THEN greatest(1, ((fr.rk - 1) * 5 + fr.n - 2) // (fr.n - 1)) ELSE 1 END AS INTEGER) AS f_score,
         CAST(CASE WHEN mr.n > 1 THEN greatest(1, ((mr.rk - 1) * 5 + mr.n - 2) // (mr.n - 1)) ELSE 1 END AS INTEGER) AS m_score
  FROM k LEFT JOIN rr USING (run_id, customer_id) LEFT JOIN fr USING (run_id, customer_id)
         LEFT JOIN mr USING (run_id, customer_id)
),
f AS (SELECT *, CAST(round_even((f_score + m_score) / 2.0, 0) AS INTEGER) AS fm_score FROM s)
SELECT run_id, customer_id, r_score, f_score, m_score, fm_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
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
       END AS segment
FROM f
