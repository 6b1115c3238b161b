-- uses: dated_payments, payment_decisions
SELECT * FROM dated_payments ANTI JOIN payment_decisions USING (ticker, dividend_date)
UNION ALL
SELECT ticker, dividend_date, amount FROM payment_decisions WHERE NOT withdrawn
