-- uses: daily_closes, dated_payments
SELECT daily_closes.ticker, price_date, close_price, count(amount) AS payment_count,
       round(coalesce(sum(amount), 0), 6) AS trailing_dividend,
       trailing_dividend / close_price AS trailing_yield
FROM daily_closes
LEFT JOIN dated_payments ON dated_payments.ticker = daily_closes.ticker
                        AND dividend_date BETWEEN price_date - 364 AND price_date
GROUP BY daily_closes.ticker, price_date, close_price
