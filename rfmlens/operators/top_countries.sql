-- Ten countries with most raw lines, ties by country text.
SELECT CAST(row_number() OVER (ORDER BY lines DESC, country) AS INTEGER) AS rank, country, lines
FROM (SELECT country, count(*) AS lines FROM invoice_lines WHERE country IS NOT NULL GROUP BY country)
ORDER BY lines DESC, country LIMIT 10
