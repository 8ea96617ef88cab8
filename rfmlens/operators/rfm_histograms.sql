-- Fifty equal-width bins per metric (last bin closed), zero-filled.
WITH seg AS {segment_customers},
long AS (
  SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS value FROM seg
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM seg
  UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM seg
),
r0 AS (SELECT metric, min(value) AS a0, max(value) AS b0 FROM long WHERE value IS NOT NULL GROUP BY metric),
r AS (SELECT metric, CASE WHEN a0 = b0 THEN a0 - 0.5 ELSE a0 END AS a,
             CASE WHEN a0 = b0 THEN b0 + 0.5 ELSE b0 END AS b FROM r0),
e AS (SELECT l.metric, l.value, r.a, r.b,
             CAST(least(49, greatest(0, floor((l.value - r.a) * 50 / (r.b - r.a)))) AS INTEGER) AS est
      FROM long l JOIN r USING (metric) WHERE l.value IS NOT NULL),
f AS (SELECT metric,
             CASE WHEN value < a + (est * (b - a)) / 50.0 THEN est - 1
                  WHEN est < 49 AND value >= a + ((est + 1) * (b - a)) / 50.0 THEN est + 1
                  ELSE est END AS bin
      FROM e),
c AS (SELECT metric, bin, count(*) AS n FROM f GROUP BY metric, bin),
grid AS (SELECT metric, a, b, CAST(g.bin AS INTEGER) AS bin FROM r, range(0, 50) AS g(bin))
SELECT grid.metric, grid.bin, a + (grid.bin * (b - a)) / 50.0 AS lower, a + ((grid.bin + 1) * (b - a)) / 50.0 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid LEFT JOIN c ON grid.metric = c.metric AND grid.bin = c.bin
