-- Per segment means, count, unrounded share and recommendation.
WITH seg AS {segment_customers},
g AS (SELECT segment, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
             avg(monetary) AS avg_monetary, count(*) AS count FROM seg GROUP BY segment)
SELECT g.segment, avg_recency, avg_frequency, avg_monetary, count,
       count * 100.0 / sum(count) OVER () AS pct,
       coalesce(c.recommendation, 'No recommendation') AS recommendation
FROM g LEFT JOIN segment_catalog c ON g.segment = c.segment
