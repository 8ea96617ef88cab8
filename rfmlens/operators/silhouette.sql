-- Exact mean silhouette of the segment labelling over all pairs.
WITH p AS {segment_points},
sz AS (SELECT label, count(*) AS n FROM p GROUP BY label),
d AS (SELECT a.customer_id, a.label AS own, b.label AS other,
             sum(sqrt((a.z_recency - b.z_recency) ** 2 + (a.z_frequency - b.z_frequency) ** 2
                      + (a.z_monetary - b.z_monetary) ** 2)) AS total
      FROM p a JOIN p b ON true GROUP BY a.customer_id, a.label, b.label),
ab AS (SELECT d.customer_id,
              max(CASE WHEN other = own THEN total / nullif(sz.n - 1, 0) END) AS a,
              max(CASE WHEN other = own THEN sz.n END) AS own_n,
              min(CASE WHEN other <> own THEN total / sz.n END) AS b
       FROM d JOIN sz ON sz.label = d.other GROUP BY d.customer_id),
s AS (SELECT CASE WHEN own_n <= 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT (SELECT count(*) FROM sz) AS n_labels,
       CASE WHEN (SELECT count(*) FROM sz) < 2 OR (SELECT count(*) FROM sz) > (SELECT count(*) FROM p) - 1 THEN NULL
            ELSE (SELECT avg(s) FROM s) END AS silhouette
