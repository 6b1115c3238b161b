SELECT source_name, ticker, date::DATE AS series_date, count(*) AS row_count,
       count(DISTINCT (date, measures)) AS distinct_rows,
       min(measures[1]) AS min_value, max(measures[1]) AS max_value
FROM (SELECT 'raw_prices' AS source_name, ticker, date, [close, open, high, low, volume] AS measures
      FROM raw_prices
      UNION ALL SELECT 'raw_dividends', ticker, date, [amount] FROM raw_dividends)
WHERE date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
