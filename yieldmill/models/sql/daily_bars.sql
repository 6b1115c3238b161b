SELECT DISTINCT ON (ticker, date::DATE)
       ticker, date::DATE AS price_date, open, high, low, close, volume
FROM raw_prices
WHERE close > 0 AND date IS NOT NULL
ORDER BY close DESC, volume DESC, high DESC, low DESC, open DESC
