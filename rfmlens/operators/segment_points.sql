-- Standardised points labelled by their segment.
WITH z AS {scale_features}, seg AS {segment_customers}
SELECT z.*, seg.segment AS label FROM z JOIN seg USING (customer_id)
