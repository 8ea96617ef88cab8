-- Customers per (segment in the previous run, segment in the latest run), null where absent.
WITH sc AS {score_saved_features},
runs AS (SELECT DISTINCT run_id FROM feature_snapshots ORDER BY run_id DESC LIMIT 2),
prev AS (SELECT min(run_id) AS p, max(run_id) AS l FROM runs),
a AS (SELECT customer_id, segment AS from_segment FROM sc, prev WHERE run_id = p AND p <> l),
b AS (SELECT customer_id, segment AS to_segment FROM sc, prev WHERE run_id = l)
SELECT from_segment, to_segment, count(DISTINCT coalesce(a.customer_id, b.customer_id)) AS customers
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
GROUP BY from_segment, to_segment
