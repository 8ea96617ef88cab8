-- Ten latest clean lines per customer.
WITH clean AS {clean_transactions},
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC NULLS LAST, invoice NULLS FIRST,
                                   stock_code NULLS FIRST, description NULLS FIRST, quantity, price) AS position
      FROM clean)
SELECT customer_id, CAST(position AS INTEGER) AS position, invoice, invoice_date, stock_code, description,
       quantity, price, total_price
FROM r WHERE position <= 10
