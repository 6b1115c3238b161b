-- uses: dated_payments
SELECT ticker, year(dividend_date)::INTEGER AS year, round(sum(amount), 6) AS total
FROM dated_payments
WHERE year(dividend_date) <= 2025
GROUP BY ALL
