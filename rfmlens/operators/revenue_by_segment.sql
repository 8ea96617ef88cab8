-- Revenue per segment and its share.
WITH seg AS {segment_customers},
g AS (SELECT segment, sum(CAST(monetary AS DECIMAL(38, 4))) AS rev FROM seg GROUP BY segment)
SELECT segment, CAST(rev AS DOUBLE) AS revenue, CAST(rev AS DOUBLE) * 100.0 / CAST(sum(rev) OVER () AS DOUBLE) AS share_pct
FROM g
