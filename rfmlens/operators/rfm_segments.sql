-- Segment of each customer from R and FM.
WITH seg AS {segment_customers} SELECT customer_id, r_score, fm_score, segment FROM seg
