-- Three-digit score code per customer.
WITH seg AS {segment_customers} SELECT customer_id, rfm_score FROM seg
