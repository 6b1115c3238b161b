SELECT ticker, date::DATE AS price_date, max(close) AS close_price
FROM raw_prices
WHERE close > 0 AND date IS NOT NULL
GROUP BY ALL
