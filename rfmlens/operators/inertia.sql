-- Within-segment sum of squared distances to the segment mean.
WITH p AS {segment_points},
c AS (SELECT label, avg(z_recency) AS cr, avg(z_frequency) AS cf, avg(z_monetary) AS cm FROM p GROUP BY label)
SELECT (SELECT count(DISTINCT label) FROM p) AS n_labels,
       sum((z_recency - cr) ** 2 + (z_frequency - cf) ** 2 + (z_monetary - cm) ** 2) AS inertia
FROM p JOIN c USING (label)
