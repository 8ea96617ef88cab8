-- Customers per segment, share to one place and the number of segments.
WITH seg AS {segment_customers},
c AS (SELECT segment, count(*) AS customers FROM seg GROUP BY segment)
SELECT segment, customers, round_even(customers * 100.0 / sum(customers) OVER (), 1) AS share_pct,
       count(*) OVER () AS n_segments
FROM c
