-- uses: daily_closes
SELECT *, lag(close_price) OVER by_day AS previous_close,
       lead(close_price) OVER by_day AS next_close,
       CASE WHEN close_price > 10 * previous_close AND close_price > 10 * next_close THEN 'up'
            WHEN previous_close > 10 * close_price AND next_close > 10 * close_price THEN 'down'
       END AS direction
FROM daily_closes
WINDOW by_day AS (PARTITION BY ticker ORDER BY price_date)
QUALIFY direction IS NOT NULL
