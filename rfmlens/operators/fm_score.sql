-- Half-even mean of F and M scores.
WITH seg AS {segment_customers} SELECT customer_id, fm_score FROM seg
