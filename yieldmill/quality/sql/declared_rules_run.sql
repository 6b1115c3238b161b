-- uses: stg_prices, stg_dividends, stg_fundamentals, int_yield_history
WITH counted (rule_name, relation, column_name, severity, failures) AS (
    SELECT 'list_key', 'companies', 'ticker', 'error', count(ticker)
    FROM (SELECT ticker FROM companies GROUP BY ticker HAVING count(*) > 1)
    UNION ALL SELECT 'volume_sign', 'stg_prices', 'volume', 'error', count(*)
    FROM stg_prices WHERE volume < 0
    UNION ALL SELECT 'payment_amount', 'stg_dividends', 'dividend_amount', 'error', count(*)
    FROM stg_dividends WHERE dividend_amount IS NULL
    UNION ALL SELECT 'bar_date', 'raw_prices', 'date', 'warn', count(*)
    FROM raw_prices WHERE date IS NULL
    UNION ALL SELECT 'home_currency', 'stg_fundamentals', 'currency', 'warn',
                     count(DISTINCT currency)
    FROM stg_fundamentals WHERE currency NOT IN ('USD', 'CAD')
    UNION ALL SELECT 'yield_range', 'int_yield_history', 'dividend_yield', 'warn', count(*)
    FROM int_yield_history WHERE dividend_yield NOT BETWEEN 0 AND 0.1
),
dated (rule_name, relation, column_name, warn_days, error_days, newest) AS (
    SELECT 'prices_fresh', 'raw_prices', 'date', 7, 30, max(date) FROM raw_prices
    UNION ALL SELECT 'dividends_fresh', 'raw_dividends', 'date', 45, 120, max(date)
    FROM raw_dividends
    UNION ALL SELECT 'fundamentals_fresh', 'raw_fundamentals', 'extracted_at', 14, 60,
                     max(extracted_at)
    FROM raw_fundamentals
)
SELECT rule_name, relation, column_name, failures, NULL::DOUBLE AS age_seconds,
       if(failures = 0, 'pass', severity) AS status
FROM counted
UNION ALL
SELECT rule_name, relation, column_name, NULL,
       (epoch_us(TIMESTAMP '2026-06-15') - epoch_us(newest)) / 1e6 AS age,
       CASE WHEN age <= warn_days * 86400 THEN 'pass'
            WHEN age <= error_days * 86400 THEN 'warn' ELSE 'error' END
FROM dated
