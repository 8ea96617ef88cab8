-- Customers per segment under the country that most of their clean lines carry.
WITH l AS (SELECT customer_id, country, count(*) AS n FROM {clean_transactions} WHERE country IS NOT NULL GROUP BY ALL),
h AS (SELECT customer_id, country FROM l QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) = 1)
SELECT h.country, segment, count(*) AS customers FROM {segment_customers} s LEFT JOIN h USING (customer_id) GROUP BY ALL
