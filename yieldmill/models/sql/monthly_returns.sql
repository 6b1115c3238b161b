-- uses: daily_closes
WITH month_ends AS (
    SELECT ticker, date_trunc('month', price_date)::DATE AS month_start,
           arg_max(close_price, price_date) AS close
    FROM daily_closes
    GROUP BY ALL
)
SELECT ticker, later.month_start, later.close / earlier.close - 1 AS monthly_return
FROM month_ends AS later
JOIN month_ends AS earlier USING (ticker)
WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH
  AND later.close / earlier.close BETWEEN 0.1 AND 10
