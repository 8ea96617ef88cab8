-- Between over within dispersion of the segment labelling.
WITH p AS {segment_points},
c AS (SELECT label, count(*) AS sz, avg(z_recency) AS cr, avg(z_frequency) AS cf, avg(z_monetary) AS cm FROM p GROUP BY label),
o AS (SELECT avg(z_recency) AS r, avg(z_frequency) AS f, avg(z_monetary) AS m, count(*) AS n FROM p),
w AS (SELECT sum((z_recency - cr) ** 2 + (z_frequency - cf) ** 2 + (z_monetary - cm) ** 2) AS w FROM p JOIN c USING (label)),
b AS (SELECT count(*) AS k, sum(sz * ((cr - r) ** 2 + (cf - f) ** 2 + (cm - m) ** 2)) AS b FROM c, o)
SELECT k AS n_labels,
       CASE WHEN k < 2 OR k > n - 1 THEN NULL WHEN w = 0 THEN 1.0 ELSE (b / (k - 1)) / (w / (n - k)) END AS calinski_harabasz
FROM b, w, o
