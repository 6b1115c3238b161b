-- uses: daily_closes, extract_prices
WITH new_closes AS (
    SELECT ticker, date::DATE AS price_date, max(close) AS new_close
    FROM extract_prices WHERE close > 0 GROUP BY ALL
),
spans AS (SELECT ticker, min(price_date) AS since, max(price_date) AS until
          FROM new_closes GROUP BY ALL)
SELECT ticker, count(*) FILTER (new_close = close_price) AS same_days,
       count(*) FILTER (new_close <> close_price) AS restated_days,
       count(*) FILTER (close_price IS NULL) AS added_days,
       count(*) FILTER (new_close IS NULL AND price_date BETWEEN since AND until) AS lost_days,
       median(new_close / close_price) AS median_ratio
FROM (SELECT * FROM new_closes FULL JOIN daily_closes USING (ticker, price_date))
JOIN spans USING (ticker)
GROUP BY ticker
