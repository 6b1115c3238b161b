SELECT ticker, date::DATE AS dividend_date, amount AS dividend_amount
FROM raw_dividends
WHERE amount > 0
