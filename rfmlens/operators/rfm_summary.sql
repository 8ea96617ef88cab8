-- Count, mean and median of the customer features.
WITH seg AS {segment_customers}
SELECT count(*) AS num_customers,
       avg(recency) AS recency_mean, quantile_cont(recency, 0.5) AS recency_median,
       avg(frequency) AS frequency_mean, quantile_cont(frequency, 0.5) AS frequency_median,
       avg(monetary) AS monetary_mean, quantile_cont(monetary, 0.5) AS monetary_median
FROM seg
