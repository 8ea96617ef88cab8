-- Every customer as a point with its segment.
WITH seg AS {segment_customers} SELECT customer_id, recency, frequency, monetary, segment FROM seg
