-- Mean z-score (sample deviation) per segment and metric.
WITH seg AS {segment_customers},
st AS (SELECT avg(recency) AS mr, stddev_samp(recency) AS sr, avg(frequency) AS mf, stddev_samp(frequency) AS sf,
              avg(monetary) AS mm, stddev_samp(monetary) AS sm FROM seg),
z AS (SELECT segment,
             CASE WHEN recency IS NULL THEN NULL WHEN coalesce(sr, 0) = 0 THEN 0.0 ELSE (recency - mr) / sr END AS zr,
             CASE WHEN frequency IS NULL THEN NULL WHEN coalesce(sf, 0) = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS zf,
             CASE WHEN monetary IS NULL THEN NULL WHEN coalesce(sm, 0) = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS zm
      FROM seg, st),
g AS (SELECT segment, avg(zr) AS r, avg(zf) AS f, avg(zm) AS m FROM z GROUP BY segment)
SELECT segment, 'Recency' AS metric, r AS value FROM g
UNION ALL SELECT segment, 'Frequency', f FROM g
UNION ALL SELECT segment, 'Monetary', m FROM g
