-- uses: stg_dividends, stg_fundamentals, int_yield_history
SELECT relation, column_name, 'not_negative' AS check_name, 'error' AS severity, ticker, bad_value
FROM (
    SELECT 'stg_dividends' AS relation, 'dividend_amount' AS column_name, ticker,
           dividend_amount AS bad_value
    FROM stg_dividends
    UNION ALL
    SELECT 'stg_fundamentals', 'current_dividend_yield', ticker, current_dividend_yield
    FROM stg_fundamentals
    UNION ALL
    SELECT 'int_yield_history', 'dividend_yield', ticker, dividend_yield FROM int_yield_history
)
WHERE bad_value < 0
UNION ALL
SELECT 'stg_fundamentals', 'payout_ratio', 'between_values', 'warn', ticker, payout_ratio
FROM stg_fundamentals
WHERE payout_ratio NOT BETWEEN 0 AND 2
