WITH seen AS (
    SELECT ticker FROM companies UNION SELECT ticker FROM raw_prices
    UNION SELECT ticker FROM raw_dividends UNION SELECT ticker FROM raw_fundamentals
),
counted AS (
    SELECT ticker,
           (SELECT count(*) FROM companies WHERE ticker = seen.ticker) AS list_rows,
           (SELECT count(*) FROM raw_prices WHERE ticker = seen.ticker) AS price_rows,
           (SELECT count(*) FROM raw_dividends WHERE ticker = seen.ticker) AS dividend_rows,
           (SELECT count(*) FROM raw_fundamentals WHERE ticker = seen.ticker) AS fundamental_rows
    FROM seen
    WHERE ticker IS NOT NULL
)
SELECT *, CASE WHEN list_rows = 0 THEN 'unlisted'
               WHEN price_rows + dividend_rows + fundamental_rows = 0 THEN 'no_data'
               WHEN 0 IN (price_rows, dividend_rows, fundamental_rows) THEN 'partial'
               ELSE 'complete' END AS status
FROM counted
