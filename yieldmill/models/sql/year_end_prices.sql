-- uses: daily_closes
SELECT DISTINCT ON (ticker, dividend_year)
       ticker, year(price_date) AS dividend_year, price_date, close_price AS year_end_price
FROM daily_closes
ORDER BY price_date DESC
