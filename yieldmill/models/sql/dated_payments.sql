SELECT ticker, date::DATE AS dividend_date, amount
FROM raw_dividends
WHERE amount > 0 AND date IS NOT NULL
