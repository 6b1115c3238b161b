-- uses: stg_prices, int_yield_history, int_dividend_cagr
WITH latest_bars AS (
    SELECT DISTINCT ON (ticker) ticker, close_price AS current_price, price_date AS price_as_of
    FROM stg_prices
    ORDER BY price_date DESC NULLS LAST, close_price DESC
),
averages AS (
    SELECT ticker, arg_max(yield_5y_rolling_avg, dividend_year) AS average_yield
    FROM int_yield_history
    GROUP BY ticker
)
SELECT * FROM latest_bars LEFT JOIN averages USING (ticker)
FULL JOIN int_dividend_cagr USING (ticker)
