-- Mean worst scatter-to-separation ratio over segments.
WITH p AS {segment_points},
c AS (SELECT label, avg(z_recency) AS cr, avg(z_frequency) AS cf, avg(z_monetary) AS cm FROM p GROUP BY label),
s AS (SELECT label, avg(sqrt((z_recency - cr) ** 2 + (z_frequency - cf) ** 2 + (z_monetary - cm) ** 2)) AS s
      FROM p JOIN c USING (label) GROUP BY label),
cs AS (SELECT * FROM c JOIN s USING (label)),
r AS (SELECT a.label, max(CASE WHEN (a.cr - b.cr) ** 2 + (a.cf - b.cf) ** 2 + (a.cm - b.cm) ** 2 = 0 THEN 0.0
                               ELSE (a.s + b.s) / sqrt((a.cr - b.cr) ** 2 + (a.cf - b.cf) ** 2 + (a.cm - b.cm) ** 2) END) AS worst
      FROM cs a JOIN cs b ON a.label <> b.label GROUP BY a.label)
SELECT (SELECT count(*) FROM c) AS n_labels,
       CASE WHEN (SELECT count(*) FROM c) < 2 OR (SELECT count(*) FROM c) > (SELECT count(*) FROM p) - 1 THEN NULL
            ELSE (SELECT avg(worst) FROM r) END AS davies_bouldin
