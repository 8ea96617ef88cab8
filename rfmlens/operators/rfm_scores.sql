-- R, F, M scores of every customer.
WITH seg AS {segment_customers}, rfm AS {compute_rfm}
SELECT rfm.customer_id, rfm.recency, rfm.frequency, rfm.monetary, seg.r_score, seg.f_score, seg.m_score
FROM rfm JOIN seg USING (customer_id)
