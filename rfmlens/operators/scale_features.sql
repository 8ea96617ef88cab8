-- Clusterable customers standardised with the population deviation (0 for a constant feature).
WITH seg AS {segment_customers},
c AS (SELECT * FROM seg WHERE recency_log IS NOT NULL AND frequency_log IS NOT NULL AND monetary_log IS NOT NULL),
st AS (SELECT avg(recency_log) AS mr, stddev_pop(recency_log) AS sr, avg(frequency_log) AS mf,
              stddev_pop(frequency_log) AS sf, avg(monetary_log) AS mm, stddev_pop(monetary_log) AS sm FROM c)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (recency_log - mr) / sr END AS z_recency,
       CASE WHEN sf = 0 THEN 0.0 ELSE (frequency_log - mf) / sf END AS z_frequency,
       CASE WHEN sm = 0 THEN 0.0 ELSE (monetary_log - mm) / sm END AS z_monetary
FROM c, st
