-- uses: updated_payments
SELECT *, lag(annual_dividend) OVER by_year AS prior_year_dividend,
       round(100 * (annual_dividend / prior_year_dividend - 1), 2) AS yoy_growth_pct
FROM (SELECT ticker, year(dividend_date) AS dividend_year, sum(amount) AS annual_dividend,
             count(*) AS payment_count
      FROM updated_payments GROUP BY ALL)
WINDOW by_year AS (PARTITION BY ticker ORDER BY dividend_year)
