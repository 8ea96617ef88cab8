-- Value quartiles of recency (reversed) and spend, rank quartiles of frequency, counted on a 4 x 4 grid.
WITH rfm AS {compute_rfm},
b AS (SELECT * FROM rfm WHERE recency IS NOT NULL),
q AS (SELECT quantile_cont(recency, 0.25) AS r1, quantile_cont(recency, 0.5) AS r2, quantile_cont(recency, 0.75) AS r3,
             quantile_cont(CAST(monetary AS DOUBLE), 0.25) AS m1, quantile_cont(CAST(monetary AS DOUBLE), 0.5) AS m2,
             quantile_cont(CAST(monetary AS DOUBLE), 0.75) AS m3 FROM b),
f AS (SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) AS rk, count(*) OVER () AS n FROM b),
s AS (
  SELECT 5 - CASE WHEN recency <= r1 THEN 1 WHEN recency <= r2 THEN 2 WHEN recency <= r3 THEN 3 ELSE 4 END AS r_quartile,
         CAST(floor(((CASE WHEN n > 1 THEN greatest(1, ((rk - 1) * 4 + n - 2) // (n - 1)) ELSE 1 END)
               + (CASE WHEN CAST(monetary AS DOUBLE) <= m1 THEN 1 WHEN CAST(monetary AS DOUBLE) <= m2 THEN 2
                       WHEN CAST(monetary AS DOUBLE) <= m3 THEN 3 ELSE 4 END)) / 2) AS INTEGER) AS fm_quartile
  FROM b JOIN f USING (customer_id), q
),
c AS (SELECT r_quartile, fm_quartile, count(*) AS n FROM s GROUP BY ALL),
grid AS (SELECT CAST(r.i AS INTEGER) AS r_quartile, CAST(m.i AS INTEGER) AS fm_quartile
         FROM range(1, 5) AS r(i), range(1, 5) AS m(i))
SELECT grid.r_quartile, grid.fm_quartile, CAST(coalesce(c.n, 0) AS BIGINT) AS customers
FROM grid LEFT JOIN c ON grid.r_quartile = c.r_quartile AND grid.fm_quartile = c.fm_quartile
