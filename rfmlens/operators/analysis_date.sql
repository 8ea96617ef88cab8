-- One day after the latest clean invoice time.
WITH clean AS {clean_transactions}
SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM clean
