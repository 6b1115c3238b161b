-- uses: dated_payments, daily_closes
WITH yearly AS (
    SELECT *, round(annual_dividend / year_end_price, 6) AS dividend_yield
    FROM (SELECT ticker, year(dividend_date) AS dividend_year, sum(amount) AS annual_dividend
          FROM dated_payments GROUP BY ALL)
    NATURAL JOIN
         (SELECT ticker, year(price_date) AS dividend_year,
                 arg_max(close_price, price_date) AS year_end_price
          FROM daily_closes GROUP BY ALL)
),
with_recent AS (
    SELECT *, (list(dividend_yield) OVER (PARTITION BY ticker ORDER BY dividend_year))[-5:]
               AS recent
    FROM yearly
)
SELECT * EXCLUDE (recent), round(list_sum(recent) / len(recent), 6) AS yield_5y_rolling_avg
FROM with_recent
