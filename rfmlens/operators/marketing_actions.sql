-- Segments largest first with their recommended action.
WITH seg AS {segment_customers},
g AS (SELECT segment, count(*) AS customer_count FROM seg GROUP BY segment)
SELECT CAST(row_number() OVER (ORDER BY customer_count DESC, g.segment) AS INTEGER) AS position,
       g.segment AS segment_name, customer_count,
       coalesce(c.recommendation, 'No action available.') AS recommended_action
FROM g LEFT JOIN segment_catalog c ON g.segment = c.segment
