SELECT ticker,
       sum(amount) FILTER (year(date) = 2025) AS annual_dividend_current,
       sum(amount) FILTER (year(date) = 2020) AS annual_dividend_5y_ago,
       sum(amount) FILTER (year(date) = 2015) AS annual_dividend_10y_ago,
       round((annual_dividend_current / annual_dividend_5y_ago) ** 0.2 - 1, 6) AS dividend_cagr_5y,
       round((annual_dividend_current / annual_dividend_10y_ago) ** 0.1 - 1, 6) AS dividend_cagr_10y
FROM raw_dividends
WHERE amount > 0
GROUP BY ticker
