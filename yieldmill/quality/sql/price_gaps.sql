-- uses: daily_closes
WITH successive AS (
    SELECT ticker, price_date AS last_date, lead(price_date) OVER by_day AS next_date,
           (next_date - last_date)::INTEGER AS gap_days,
           lead(market_day) OVER by_day - market_day - 1 AS missed_market_days
    FROM (SELECT *, dense_rank() OVER (ORDER BY price_date) AS market_day FROM daily_closes)
    WINDOW by_day AS (PARTITION BY ticker ORDER BY price_date)
)
SELECT *, if(gap_days > 30, 'error', 'warn') AS status FROM successive WHERE gap_days > 7
