-- Catalog text of each customer's segment, exact name match, with defaults.
WITH seg AS {segment_customers}
SELECT s.customer_id, s.segment, c.description,
       coalesce(c.recommendation, 'No recommendation') AS recommendation,
       coalesce(c.color, '#6C63FF') AS color,
       coalesce(c.icon, '👤') AS icon
FROM seg s LEFT JOIN segment_catalog c ON s.segment = c.segment
