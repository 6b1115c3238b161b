-- uses: daily_closes, dated_payments
WITH weights AS (
    SELECT dated_payments.ticker, dividend_date, amount / close_price AS weight
    FROM dated_payments
    ASOF JOIN daily_closes ON dated_payments.ticker = daily_closes.ticker
        AND dividend_date > price_date
),
years AS (
    SELECT ticker, dividend_year::INTEGER AS dividend_year, annual_dividend, adjusted_price,
           adjusted_price * (1 + (SELECT coalesce(sum(weight), 0) FROM weights
                                  WHERE ticker = ends.ticker AND dividend_date > last_day))
               AS traded_price
    FROM (SELECT ticker, year(price_date) AS dividend_year, max(price_date) AS last_day,
                 arg_max(close_price, price_date) AS adjusted_price
          FROM daily_closes GROUP BY ALL) AS ends
    NATURAL JOIN (SELECT ticker, year(dividend_date) AS dividend_year,
                         sum(amount) AS annual_dividend
                  FROM dated_payments GROUP BY ALL)
)
SELECT *, annual_dividend / adjusted_price AS adjusted_yield,
       annual_dividend / traded_price AS traded_yield
FROM years
